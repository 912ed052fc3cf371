"""RFM scores and segment summaries against a computation that counts smaller values."""

import datetime as dt
import re
from bisect import bisect_left
from collections import Counter, defaultdict

import duckdb
import pytest

from walletscope.operators.ranking import exact_percent_rank
from walletscope.operators.segmentation import RFM_DEFAULT_SEGMENT, RFM_SEGMENT_RULES
from walletscope.plans import customers, reports

LAST_DAY = dt.date(2020, 12, 31)


def percent_ranks(values, descending):
    """(values sorted before) / (n - 1), NULL being the lowest value."""
    keys = sorted((v is not None, v or 0) for v in values)
    if descending:
        keys = sorted((-a, -b) for a, b in keys)
    key = lambda v: (-(v is not None), -(v or 0)) if descending else (v is not None, v or 0)
    return [bisect_left(keys, key(v)) / max(1, len(keys) - 1) for v in values]


def expected_scores(folder, by_text=False, as_of=LAST_DAY, before=dt.date(9999, 1, 1)):
    rows = duckdb.connect().execute(f"""
        SELECT customer_id, transaction_time, charged_amount FROM (SELECT * FROM '{folder}/fact_transaction_2019.parquet'
                                  UNION SELECT * FROM '{folder}/fact_transaction_2020.parquet') f
        JOIN '{folder}/dim_scenario.parquet' s USING (scenario_id)
        WHERE status_id = 1 AND sub_category = 'Telco Card' AND transaction_time < '{before}'""").fetchall()
    days, spent = defaultdict(set), defaultdict(list)
    for customer, time, amount in rows:
        days[customer].add(time.date())
        spent[customer] += [] if amount is None else [amount]
    who = list(days)
    last = lambda c: max(days[c], key=(lambda d: d.strftime("%m/%d/%Y")) if by_text else None)
    metrics = [[(as_of - last(c)).days for c in who], [len(days[c]) for c in who],
               [sum(spent[c]) if spent[c] else None for c in who]]
    ranks = [percent_ranks(m, descending) for m, descending in zip(metrics, (False, True, True))]
    out = {}
    for i, customer in enumerate(who):
        score = "".join(str(1 + sum(r[i] > cut for cut in (0.25, 0.5, 0.75))) for r in ranks)
        segment = next((name for form, name in RFM_SEGMENT_RULES if re.fullmatch(form, score)),
                       RFM_DEFAULT_SEGMENT)
        out[customer] = (*[m[i] for m in metrics], *[round(r[i], 12) for r in ranks], score, segment)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_and_summaries(spark, data_root, folder):
    tables = str(data_root / folder)
    want = expected_scores(tables)
    got = {r.customer_id: (r.recency, r.frequency, r.monetary, *[round(x, 12) for x in (
        r.r_rank, r.f_rank, r.m_rank)], r.rfm_score, r.segment)
        for r in customers.rfm_customer_scores(spark, tables).collect()}
    assert got == want
    for job, scores in ((reports.rfm_segment_summary, want),
                        (reports.rfm_segment_summary_as_written, expected_scores(tables, True))):
        sizes = Counter(v[-1] for c, v in scores.items() if c is not None)
        found = {r.segment: r.number_users for r in job(spark, tables).collect()}
        assert {k: v for k, v in found.items() if v} == sizes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_between_segments(spark, data_root, folder):
    tables = str(data_root / folder)
    before = expected_scores(tables, as_of=dt.date(2019, 12, 31), before=dt.date(2020, 1, 1))
    after = expected_scores(tables)
    moves = Counter((before[c][-1] if c in before else "absent", after[c][-1]) for c in after if c is not None)
    found = customers.rfm_segment_migration(spark, tables).collect()
    assert {(r.segment_2019, r.segment_2020): r.num_customers for r in found} == moves


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_with_ties_and_nulls(spark, descending):
    values = [5, 5, None, 1, 9, 9, 9, None, -3, 700, 2] * 3
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    got = {r.i: r.p for r in exact_percent_rank(frame, "v", "p", descending, ranges=4).collect()}
    assert [got[i] for i in range(len(values))] == pytest.approx(percent_ranks(values, descending))
