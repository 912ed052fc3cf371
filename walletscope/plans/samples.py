"""Seeded stratified sample of paying customers with all their successful transactions.

A customer's stratum is the category of their first successful payment. Each
stratum of m customers gives exactly max(1, round(m / 100)) customers, drawn
uniformly by a seeded hash of the customer id. Picking the k smallest hashes
of a stratum would need a sort of the whole stratum in one task (a stratum can
hold a third of all customers), so a per-stratum hash threshold first keeps a
little over k candidates; only those are ranked. A stratum whose threshold
left fewer than k candidates (very unlikely) is ranked in full, so the result
is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.operators.combine import BROADCAST_ROW_LIMIT
from walletscope.plans.rows import PAYMENT, fact_rows, with_scenario
from walletscope.sources.tables import (
    FACT_COLUMNS, WalletTables, load_wallet_tables, wallet_query)

DEFAULT_SEED = 20_190_101
# Candidates kept per stratum: about OVERSAMPLE x k + SLACK before exact ranking.
OVERSAMPLE, SLACK = 1.2, 20
UNIT_BITS = 53
# Ranges of the hash per stratum when picking its smallest hashes.
RANGES = 64


def uniform_hash(column: str, seed: int) -> F.Column:
    """A value in [0, 1) that looks uniformly random per (seed, value) and never changes."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << UNIT_BITS))
    return bits.cast("double") / F.lit(float(1 << UNIT_BITS))


def sample_size(m: F.Column) -> F.Column:
    """max(1, round(m / 100)) with halves rounded up, in exact integer arithmetic."""
    return F.greatest(F.lit(1), F.floor((m + F.lit(50)) / F.lit(100)).cast("long"))


def customer_strata(rows: DataFrame) -> DataFrame:
    """(customer_id, stratum): category of the customer's earliest Payment row.

    Ties by smallest transaction id, then category ascending with NULL first.
    A ``min_by`` aggregate, combined map-side, so a very active customer costs
    one partial state per task.
    """
    payments = rows.where(F.col("transaction_type") == PAYMENT)
    c = F.col("category")
    order = F.struct("transaction_time", "transaction_id", c.isNotNull(), c)
    return (payments.groupBy("customer_id")
            .agg(F.min_by(F.struct(c.alias("stratum")), order).alias("_s"))
            .select("customer_id", "_s.stratum"))


def stratified_sample(strata: DataFrame, seed: int, spark) -> DataFrame:
    """The chosen (customer_id, stratum) pairs: exactly k per stratum, smallest hashes first."""
    # One row per customer, read three times below: written once so the per-customer
    # aggregation over all rows is not recomputed.
    keyed = strata.withColumn("_u", uniform_hash("customer_id", seed)).checkpoint()
    sizes = (keyed.groupBy("stratum").agg(F.count(F.lit(1)).alias("_m"))
             .withColumn("_k", sample_size(F.col("_m")))
             .withColumn("_thr", F.least(F.lit(1.0), (F.lit(OVERSAMPLE) * F.col("_k")
                                                      + F.lit(SLACK)) / F.col("_m"))))
    # One row per stratum (a category label). Its row count is taken once; the tables
    # derived from it below have at most as many rows (or RANGES times as many).
    sizes = sizes.checkpoint(eager=True)
    strata_count = sizes.count()

    def hint(df, rows_each=1):
        return F.broadcast(df) if strata_count * rows_each <= BROADCAST_ROW_LIMIT else df

    sizes = hint(sizes)

    def candidates(sz):
        joined = keyed.join(sz, keyed["stratum"].eqNullSafe(sz["stratum"]))
        return joined.where(F.col("_u") < F.col("_thr")).select(
            keyed["customer_id"], keyed["stratum"], "_u", "_k", "_thr")

    found = candidates(sizes).groupBy("stratum").agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"))
    short = found.where(F.col("_c") < F.col("_k")).select("stratum")
    sizes = sizes.join(hint(short.withColumn("_short", F.lit(True))),
                       sizes["stratum"].eqNullSafe(short["stratum"]), "left").select(
        sizes["stratum"], "_k",
        F.when(F.col("_short"), F.lit(2.0)).otherwise(F.col("_thr")).alias("_thr"))
    return smallest_hashes(candidates(hint(sizes)), hint)


def smallest_hashes(candidates: DataFrame, hint) -> DataFrame:
    """The ``_k`` candidates of each stratum with the smallest (``_u``, customer_id).

    A stratum's candidates are cut into RANGES ranges of ``_u`` (below ``_thr``).
    Ranges wholly before the k-th candidate are taken as they are, later ones
    dropped, and only the one range holding the k-th candidate is ranked, so no
    task sorts a whole stratum. Equal ``_u`` values fall in the same range, so
    the result is the same as ranking each stratum in full.
    """
    bucket = F.least(F.floor(F.col("_u") / F.col("_thr") * F.lit(RANGES)),
                     F.lit(RANGES - 1)).cast("int")
    cands = candidates.withColumn("_b", bucket)
    per_range = cands.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("stratum").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    per_range = hint(per_range.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(F.col("stratum").alias("_rs"), F.col("_b").alias("_rb"), "_n", "_before"),
        RANGES)
    on = F.col("stratum").eqNullSafe(F.col("_rs")) & (F.col("_b") == F.col("_rb"))
    placed = cands.join(per_range, on).select(
        "customer_id", "stratum", "_u", "_k", "_b", "_n", "_before")
    whole = placed.where(F.col("_before") + F.col("_n") <= F.col("_k"))
    edge = placed.where((F.col("_before") < F.col("_k"))
                        & (F.col("_before") + F.col("_n") > F.col("_k")))
    within = Window.partitionBy("stratum", "_b").orderBy("_u", "customer_id")
    edge = (edge.withColumn("_r", F.row_number().over(within))
            .where(F.col("_r") <= F.col("_k") - F.col("_before")))
    return (whole.select("customer_id", "stratum")
            .unionByName(edge.select("customer_id", "stratum")))


@wallet_query
def stratified_customer_sample(tables: WalletTables, seed: int = DEFAULT_SEED) -> DataFrame:
    """About 1% of paying customers per first-payment category, with all their kept rows."""
    # Repeated rows change no stratum, so only the chosen customers' rows are de-duplicated.
    rows = fact_rows(tables, distinct=False).where(F.col("customer_id").isNotNull())
    labelled = with_scenario(tables, rows, ["transaction_type", "category"])
    chosen = stratified_sample(customer_strata(labelled), seed, tables.spark)
    return rows.join(chosen, "customer_id").select(*FACT_COLUMNS, "stratum").distinct()


SAMPLES = {"stratified_customer_sample": stratified_customer_sample}
