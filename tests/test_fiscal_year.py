"""The close by financial year on figures worked out by hand. The company and its postings
are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from ledgerloom.operators.fiscal_year import fiscal_year_close

# A company that keeps its books in euros: 100 of capital, sales of 50, 30 and 20, costs of 10.
POSTINGS = [
    (date(2023, 11, 5), "cash", 100), (date(2023, 11, 5), "capital", -100),
    (date(2023, 12, 9), "cash", 50), (date(2023, 12, 9), "sales", -50),
    (date(2024, 1, 15), "cash", 30), (date(2024, 1, 15), "sales", -30),
    (date(2024, 1, 20), "cash", -10), (date(2024, 1, 20), "rent", 10),
    (date(2025, 1, 3), "cash", 20), (date(2025, 1, 3), "sales", -20),
]
LINES = {
    "cash": ("cash", "SFP", 1, "ASSETS"), "capital": ("share_capital", "SFP", -1, "EQUITY AND LIABILITIES"),
    "sales": ("revenue", "SCI", -1, "INCOME"), "rent": ("premises_costs", "SCI", 1, "EXPENSES"),
    "-1": ("taxation", "SCI", 1, "EXPENSES"), "-2": ("tax_recoverable", "SFP", 1, "ASSETS"),
    "-3": ("retained_earnings", "SFP", -1, "EQUITY AND LIABILITIES"), "-4": ("net_profit", "SFP", -1, "EQUITY AND LIABILITIES"),
    "-5": ("translation_reserve", "SFP", -1, "EQUITY AND LIABILITIES"),
}


@pytest.fixture(scope="module")
def tables(spark):
    entries = [
        ("E1", n, when, account, D(amount), D(max(amount, 0)), D(max(-amount, 0)), "false", datetime(2025, 2, 1))
        for n, (when, account, amount) in enumerate(POSTINGS)
    ]
    mapped = [("E1", a, line[0], date(1900, 1, 1), date(9999, 12, 31)) for a, line in LINES.items() if a[0] != "-"]
    catalogue = [("STATEMENT", *line, None, None, line[0], None, 1) for line in LINES.values()]
    frame = spark.createDataFrame
    return SimpleNamespace(
        ledger_entries=frame(entries, "entity string, entry_no long, posting_date date, gl_account_no string, amount decimal(20,4),"
                             " debit_amount decimal(20,4), credit_amount decimal(20,4), reversed string, loaded_at timestamp"),
        descriptive_entries=frame([], "entity string, posting_date date, description string, net_debit_credit decimal(20,4),"
                                  " amount_group_supplied decimal(20,4)"),
        accrual_overlay=frame([], "entity string, period string, account string, description string, accrual_local decimal(20,4)"),
        account_map=frame(mapped, "entity string, account string, line_code string, effective_from date, effective_to date"),
        line_catalogue=frame(catalogue, "catalogue string, line_code string, statement_type string, sign_multiplier int,"
                             " category_l1 string, category_l2 string, category_l3 string, line_label string, tb_category string,"
                             " line_order int"),
        entity_register=frame([("E1", "EUR", None, "Full")],
                              "entity_code string, functional_ccy string, region string, consolidation_method string"),
        fx_rates=frame([], "currency string, period string, rate_type string, rate_to_group decimal(16,10)"),
        tax_rates=frame([("E1", p, D("0.1")) for p in ("2023-12", "2024-01", "2024-12", "2025-01")],
                        "entity string, period string, tax_rate decimal(7,6)"),
    )


def figures(tables, first_month):
    rows = fiscal_year_close(tables, first_month).collect()
    assert all(r.amount_local == r.amount_group or r.line_code == "translation_reserve" for r in rows)
    return {(r.period, r.line_code): (float(r.amount_local), r.prior_year_group) for r in rows}


def test_two_year_ends_and_their_tax(tables):
    found = figures(tables, 1)
    year = lambda period: {line: amount for (p, line), (amount, _) in found.items() if p == period}
    # 2023: profit 50, tax 5. 2024: profit 20, tax 2. 2025: profit 20, tax 2.
    assert year("2023-12") == {"cash": 150, "share_capital": 100, "revenue": 50, "taxation": 5, "tax_recoverable": -5, "net_profit": 45}
    assert year("2024-12") == {"cash": 170, "share_capital": 100, "revenue": 30, "premises_costs": 10, "taxation": 2,
                               "tax_recoverable": -7, "retained_earnings": 45, "net_profit": 18}
    assert year("2025-01") == {"cash": 190, "share_capital": 100, "revenue": 20, "premises_costs": 0, "taxation": 2,
                               "tax_recoverable": -9, "retained_earnings": 63, "net_profit": 18}
    assert found["2025-01", "revenue"][1] == 30 and found["2024-12", "cash"][1] == 150
    assert found["2024-12", "retained_earnings"][1] is None
    for period in {p for p, _ in found}:
        of = year(period)
        assets = of["cash"] + of.get("tax_recoverable", 0)
        assert assets == of["share_capital"] + of.get("retained_earnings", 0) + of["net_profit"]


def test_a_year_that_begins_in_december(tables):
    found = figures(tables, 12)
    assert found["2024-01", "revenue"][0] == 80 and found["2025-01", "revenue"][0] == 20
    assert found["2023-11", "net_profit"][0] == 0 and found["2024-12", "revenue"][0] == 0
    # The year to November 2024 has no tax rate in its last month: 80 - 10.
    assert found["2024-12", "retained_earnings"][0] == 70
