"""Workbook jobs against DuckDB reference SQL. The statement sheets of the two
smaller scales name only two entities, below the three-column minimum, so the
statement jobs are checked on the sf0.1 cell table (which stays small)."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerloom.operators import sheets
from ledgerloom.plans import sheet_queries as q
from ledgerloom.plans import sheet_sql as sql
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (q.tb_sheet_balances, sql.TB_SHEET_BALANCES_SQL),
    (q.fx_rate_intake, sql.FX_RATE_INTAKE_SQL),
    (q.reported_statements, sql.REPORTED_STATEMENTS_SQL),
    (q.reported_by_line, sql.REPORTED_BY_LINE_SQL),
    (q.statement_matrix, sql.STATEMENT_MATRIX_SQL),
    (q.check_cross_foot, sql.CHECK_CROSS_FOOT_SQL),
    (q.check_unmapped_labels, sql.CHECK_UNMAPPED_LABELS_SQL),
    (q.check_extract_coverage, sql.CHECK_EXTRACT_COVERAGE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder_and_duck(request):
    folder = os.path.join(data_root(), request.param)
    con = duck_for(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,reference", CASES, ids=IDS)
def test_matches_reference_sql(spark, folder_and_duck, job, reference):
    folder, con = folder_and_duck
    assert_same(job(spark, folder), con.sql(reference))


def test_statement_jobs_find_rows_at_sf01(spark):
    folder = os.path.join(data_root(), "sf0.1")
    assert q.reported_statements(spark, folder).count() > 0
    assert q.check_cross_foot(spark, folder).count() > 0
    totals = q.check_statement_totals(spark, folder)
    assert totals.filter("detail_total is not null").count() > 0


def test_two_entity_sheets_need_a_lower_minimum(spark):
    folder = os.path.join(data_root(), "sf0.01")
    assert q.reported_statements(spark, folder).count() == 0
    assert q.reported_statements(spark, folder, min_entities=2).count() > 0


def test_totals_of_totals_are_compared_by_category(spark):
    """A made-up balance sheet whose grand total is 5 too high for one entity."""
    names = ("E1", "E2", "E3")
    rows = [("", "", None), ("x", "Cash", 10), ("", "Total current assets", 10), ("x", "Plant", 20), ("x", "Unknown", 1),
            ("", "Total other assets", 21), ("", "Total assets", 30), ("", "Total", 1)]
    cells = [("p", "2025-01", "SFP", 1, c, "s", name, None) for c, name in enumerate(names, 3)]
    for r, (marker, label, number) in enumerate(rows[1:], 2):
        cells += [("p", "2025-01", "SFP", r, 1, "s", marker, None), ("p", "2025-01", "SFP", r, 2, "s", label, None)]
        cells += [("p", "2025-01", "SFP", r, c, "n", None, Decimal(number + 5 * (label == "Total assets" and c == 4)))
                  for c in (3, 4, 5)]
    cells = spark.createDataFrame(
        cells, "path string, period string, sheet string, row int, col int, kind string, text string, number decimal(30,10)")
    catalogue = spark.createDataFrame(
        [("STATEMENT", "cash", "SFP", 1, 1, "ASSETS", None, None, "Cash", None),
         ("STATEMENT", "plant", "SFP", 1, 2, "ASSETS", None, None, "Plant", None)],
        "catalogue string, line_code string, statement_type string, sign_multiplier int, line_order int, category_l1 string, "
        "category_l2 string, category_l3 string, line_label string, tb_category string")
    entities = spark.createDataFrame([(n,) for n in names], "entity_code string")
    reported = sheets.reported_statements(cells, catalogue, entities)
    out = sheets.check_statement_totals(cells, reported, entities, catalogue)
    got = {(r.total_label, r.entity): (r.detail_total, r.difference, r.unmapped_amount) for r in out.collect()}
    assert len(got) == 9
    assert got["Total current assets", "E2"] == (10, 0, 0)
    assert got["Total other assets", "E1"] == (21, 0, 1)
    assert got["Total assets", "E1"] == (30, 0, 0)
    assert got["Total assets", "E2"] == (30, -5, 0)
