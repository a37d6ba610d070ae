"""Restated close: the earliest affected month follows the entries loaded since the
cut-off, and the restated rows are the full rebuild's rows from that month on."""

from __future__ import annotations

import pytest

from ledgerloom.functions.expressions import period_of
from ledgerloom.operators import restatement
from ledgerloom.plans import close_queries as q
from ledgerloom.sources.stored import read_stored
from ledgerloom.sources.tables import Tables
from tests.compare import rows_of


@pytest.mark.parametrize("since", [None, "2026-01-01 00:00:00"])
def test_restated_rows_follow_the_earliest_affected_month(spark, sf_dir, duck, since):
    got = q.restated_close(spark, sf_dir, since)
    cutoff = (
        "(select date_trunc('month', max(loaded_at)) from ledger_entries)" if since is None
        else f"timestamptz '{since}+00'"
    )
    want_from = duck.sql(
        f"select min(strftime(posting_date, '%Y-%m')) from ledger_entries where loaded_at >= {cutoff}"
    ).fetchall()[0][0]
    assert {r.restated_from for r in got.select("restated_from").distinct().collect()} == {want_from}
    full = q.entity_trial_balance(spark, sf_dir).filter(f"period >= '{want_from}'")
    cols = full.columns
    assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols, 4) == rows_of(
        [r.asDict() for r in full.collect()], cols, 4)


def test_a_restated_store_equals_a_full_close(spark, small_dir, tmp_path):
    store = str(tmp_path)
    t = Tables(spark, small_dir)
    months = [r.period for r in t.ledger_entries.select(period_of("posting_date").alias("period")).distinct().collect()]
    cut = sorted(months)[-8]
    # The ledger as it was before any entry of the last eight months, and none of them closed.
    early = t.ledger_entries.filter(period_of("posting_date") < cut)
    restatement.store_close(t.replaced(ledger_entries=early), store)
    full = q.entity_trial_balance(spark, small_dir)
    for start in (sorted(months)[-2], cut, cut):
        restatement.restate(t, store, start)
        stored = read_stored(spark, f"{store}/entity_trial_balance", full.schema)
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()
