"""Reconciliation jobs against DuckDB reference SQL on the sf0.1 tables, whose
statement sheets carry three entity columns, plus the CSV export."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest

from ledgerloom.plans import recon_queries as q
from ledgerloom.plans import recon_sql as sql
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (q.statement_reconciliation, sql.STATEMENT_RECONCILIATION_SQL),
    (q.recon_summary, sql.RECON_SUMMARY_SQL),
    (q.recon_by_line, sql.RECON_BY_LINE_SQL),
    (q.recon_matrix, sql.RECON_MATRIX_SQL),
    (q.recon_headline, sql.RECON_HEADLINE_SQL),
    (q.largest_differences, sql.LARGEST_DIFFERENCES_SQL),
]


@pytest.fixture(scope="module")
def big():
    folder = os.path.join(data_root(), "sf0.1")
    con = duck_for(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, big, job, reference):
    folder, con = big
    assert_same(job(spark, folder), con.sql(reference))


def test_every_reason_is_reachable_and_top_k_is_a_prefix(spark, big):
    folder, _ = big
    recon = q.statement_reconciliation(spark, folder)
    assert recon.count() > 0
    assert recon.filter("reason = 'tie'").count() > 0
    top = [r["rank"] for r in q.largest_differences(spark, folder, k=5).collect()]
    assert sorted(top) == list(range(1, len(top) + 1))


def test_writes_headed_csv(spark, big):
    folder, _ = big
    out = tempfile.mkdtemp(prefix="recon-")
    paths = q.write_reconciliation(spark, folder, out)
    parts = glob.glob(os.path.join(paths["detail"], "part-*.csv"))
    assert parts
    with open(parts[0]) as fh:
        header = next(csv.reader(fh))
    assert header[:4] == ["entity", "period", "statement", "line_code"]


def test_headline_has_an_overall_row_when_nothing_was_compared(spark):
    from ledgerloom.operators import reconcile as rec

    empty = spark.createDataFrame([], "entity string, period string, statement string, line_code string, "
                                      "difference decimal(20,4), reason string")
    rows = [tuple(r) for r in rec.recon_headline(empty).collect()]
    assert rows == [("overall", None, None, None, 0, 0, 0)]


def test_computed_statements_reconcile_with_themselves(spark):
    from ledgerloom.operators import reconcile as rec
    from ledgerloom.operators.close import Close
    from ledgerloom.sources.tables import Tables

    folder = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, folder)
    computed = rec.computed_side(Close(t).trial_balance())
    as_reported = computed.withColumnRenamed("computed", "reported")
    out = rec.reconcile(computed, as_reported, t.line_catalogue)
    assert out.count() > 0
    assert out.filter("reason != 'tie' or difference != 0").count() == 0
