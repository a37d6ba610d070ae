"""Why closed figures change: late postings, balance bridges and intercompany eliminations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import intercompany
from ledgerloom.operators.balance_bridge import balance_bridge
from ledgerloom.operators.restatement import restatement_impact
from ledgerloom.plans import close_queries
from ledgerloom.sources.stored import read_stored
from ledgerloom.sources.tables import Tables

ENTRY = "entity string, entry_no long, gl_account_no string, posting_date date, amount decimal(20,4), reversed string, loaded_at timestamp"
SPAN = "entity string, account string, line_code string, effective_from date, effective_to date"


def reference_tables(spark):
    """Two balance sheet lines, one company in US dollars and its closing rates."""
    catalogue = spark.createDataFrame(
        [("STATEMENT", line, "SFP", 1, 1, "ASSETS", "", "", line, "") for line in ("cash", "loans")],
        "catalogue string, line_code string, statement_type string, sign_multiplier int, line_order int, "
        "category_l1 string, category_l2 string, category_l3 string, line_label string, tb_category string",
    )
    entities = spark.createDataFrame(
        [("A", "USD", "", "Full")], "entity_code string, functional_ccy string, region string, consolidation_method string"
    )
    rates = spark.createDataFrame(
        [("USD", "2024-01", "CLOSING", Decimal("0.5")), ("USD", "2024-02", "CLOSING", Decimal("0.6"))],
        "currency string, period string, rate_type string, rate_to_group decimal(16,10)",
    )
    return catalogue, entities, rates


def entry(no, account, day, amount, loaded, is_reversed=None):
    return ("A", no, account, dt.date.fromisoformat(day), Decimal(amount), is_reversed, dt.datetime.fromisoformat(loaded))


def test_late_postings_change_only_months_closed_before_they_came(spark):
    entries = spark.createDataFrame(
        [
            entry(1, "10", "2024-01-10", 100, "2024-01-11 08:00:00"),
            # The last moment before January closes, and the first one after.
            entry(2, "10", "2024-01-31", 7, "2024-02-05 23:59:59"),
            entry(3, "10", "2024-01-31", 20, "2024-02-06 00:00:00"),
            entry(3, "10", "2024-01-31", 20, "2024-04-01 00:00:00"),
            entry(4, "10", "2024-01-31", 999, "2024-02-09 00:00:00", "TRUE"),
            entry(5, "99", "2024-02-01", 4, "2024-06-01 00:00:00"),
        ],
        ENTRY,
    )
    spans = spark.createDataFrame([("A", "10", "cash", dt.date(1900, 1, 1), dt.date(9999, 12, 31))], SPAN)
    rows = restatement_impact(entries, spans, *reference_tables(spark)).collect()
    found = {(r.period, r.line_code): (r.closed_local, r.current_local, r.change_group) for r in rows}
    assert found == {("2024-01", "cash"): (107, 127, 10), ("2024-02", None): (0, 4, 4)}


def test_bridge_tells_postings_reclassified_accounts_and_rates_apart(spark):
    entries = spark.createDataFrame(
        [entry(1, "10", "2024-01-10", 100, "2024-01-11 08:00:00"), entry(2, "10", "2024-02-10", 10, "2024-02-11 08:00:00"),
         entry(3, "20", "2024-01-10", 50, "2024-01-11 08:00:00")],
        ENTRY,
    )
    spans = spark.createDataFrame(
        [("A", "10", "cash", dt.date(1900, 1, 1), dt.date(9999, 12, 31)),
         ("A", "20", "cash", dt.date(1900, 1, 1), dt.date(2024, 1, 31)),
         ("A", "20", "loans", dt.date(2024, 2, 1), dt.date(9999, 12, 31))],
        SPAN,
    )
    rows = balance_bridge(entries, spans, *reference_tables(spark)).collect()
    found = {(r.line_code, r.period): tuple(r)[3:] for r in rows}
    # Opening, postings, reclassified, exchange, closing.
    assert found == {
        ("cash", "2024-01"): (0, 75, 0, 0, 75),
        ("cash", "2024-02"): (75, 6, -25, 10, 66),
        ("loans", "2024-02"): (0, 0, 25, 5, 30),
    }


def test_bridge_adds_up_on_whole_ledgers(spark, sf_dir):
    bridge = close_queries.balance_bridge(spark, sf_dir).cache()
    parts = F.col("opening_group") + F.col("postings_group") + F.col("reclassified_group") + F.col("exchange_group")
    assert bridge.count() > 0
    assert bridge.filter(F.abs(parts - F.col("closing_group")) > 0.0005).count() == 0
    euro = Tables(spark, sf_dir).entity_register.filter("functional_ccy = 'EUR'").select(F.col("entity_code").alias("entity"))
    assert bridge.join(euro, "entity").filter("exchange_group <> 0").count() == 0


def test_eliminations_replace_earlier_ones_and_keep_journals_by_hand(spark, sf_dir, tmp_path):
    t, store = Tables(spark, sf_dir), str(tmp_path / "journals")
    by_hand = t.manual_journals
    intercompany.store_journals(by_hand, store)
    first = close_queries.intercompany_eliminations(spark, sf_dir, store)
    assert first.count() > 0
    totals = first.groupBy("journal_id").agg(F.sum("debit_group").alias("d"), F.sum("credit_group").alias("c"))
    assert totals.filter("d <> c").count() == 0

    def stored():
        return read_stored(spark, store, by_hand.schema)

    assert stored().count() == by_hand.count() + first.count()
    close_queries.intercompany_eliminations(spark, sf_dir, store)
    assert stored().count() == by_hand.count() + first.count()
    # Companies that no longer agree on anything leave no journals behind.
    intercompany.store_eliminations(first.limit(0), store)
    assert stored().exceptAll(by_hand).count() == 0 and by_hand.exceptAll(stored()).count() == 0


def test_streams_add_up_to_the_management_lines(spark, sf_dir):
    streams = close_queries.revenue_streams(spark, sf_dir).groupBy("period", "line_code").agg(F.sum("amount").alias("amount"))
    lines = close_queries.management_pl(spark, sf_dir).select("period", "line_code", "gross")
    both = lines.join(streams, ["period", "line_code"], "full")
    assert streams.count() > 0
    apart = F.abs(F.coalesce("gross", F.lit(0)) - F.coalesce("amount", F.lit(0)))
    assert both.filter(apart > 0.01).count() == 0
