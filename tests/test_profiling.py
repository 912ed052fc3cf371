"""Profiles pre-aggregated at a finer grain equal the direct profile."""

from walletscope.operators.profiling import entity_profile

ROWS = [
    # entity, scenario, category, amount, txn
    (1, 10, "A", 5, 100),
    (1, 10, "A", 5, 100),      # repeated row
    (1, 11, "A", None, 101),   # NULL amount
    (1, 12, None, 7, 102),     # NULL category
    (2, None, None, 3, None),  # NULL scenario, category and id
    (None, 10, "A", 9, 103),   # NULL entity is a group of its own
    (None, 13, "B", -4, 104),
    (3, None, None, None, None),
]
SCHEMA = "customer_id long, scenario_id long, category string, amount long, txn long"


def test_grain_matches_direct_profile(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    spec = dict(counts={"n": "txn"}, distincts={"scen": "scenario_id", "cat": "category"},
                sums={"total": "amount"}, mins={"lo": "amount"}, maxs={"hi": "txn"})
    direct = entity_profile(df, "customer_id", **spec)
    fine = entity_profile(df, "customer_id", grain=["scenario_id", "category"], **spec)
    assert fine.columns == direct.columns
    assert fine.schema == direct.schema
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(fine.collect(), key=key) == sorted(direct.collect(), key=key)
    got = {r.customer_id: r for r in fine.collect()}
    assert (got[1].n, got[1].scen, got[1].cat, got[1].total, got[1].lo, got[1].hi) == (4, 3, 1, 17, 5, 102)
    assert (got[3].n, got[3].scen, got[3].cat, got[3].total) == (0, 0, 0, None)
