"""The median of implied rates against a full sort, on ratios that the test makes up."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal as D

from ledgerloom.operators.fx_audit import implied_rates


def test_median_equals_a_full_sort(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for month, count in enumerate([4, 5, 6, 99, 1000, 20001], 1):
        amounts = [(D(rng.choice([1001, 2000, -5000])), D(rng.choice([7000, rng.randrange(5000, 9000)]))) for _ in range(count)]
        rows += [("E1", date(2025, month, 3), local, group) for local, group in amounts]
        if count >= 5:
            want[f"2025-{month:02}"] = (count, sorted(float(g) / float(x) for x, g in amounts)[count // 2])
    entries = spark.createDataFrame(rows, "entity string, posting_date date, net_debit_credit decimal(20,4), amount_group_supplied decimal(20,4)")
    register = spark.createDataFrame([("E1", "USD")], "entity_code string, functional_ccy string")
    found = {r.period: (r.rows, r.implied_rate) for r in implied_rates(entries.repartition(7), register).collect()}
    assert found == want
