"""Sketch-based estimates that need one pass and a fixed amount of memory per task.

* distinct counts use HyperLogLog sketches, merged map-side;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``);
* an approximate percent rank maps each value through a fixed grid of quantile
  cut points, found in one aggregation, with a binary search per row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the buckets of a distinct-count sketch; 14 keep the error below 1%.
SKETCH_BITS = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000
# Number of grid steps for the approximate percent rank (resolution 1 / steps).
RANK_GRID_STEPS = 2_000


def distinct_counts(df: DataFrame, by: Sequence[str], column: str, output: str) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``by`` group, in one pass."""
    sketch = F.hll_sketch_agg(column, F.lit(SKETCH_BITS))
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).alias(output))


def approx_quantiles_long(df: DataFrame, by: Sequence[str], value: str,
                          probabilities: Sequence[float],
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per (group, q): ``q``, the estimated quantile ``value`` and the group size ``n``.

    Each estimate is a value of the group whose rank is within n / accuracy of q x n.
    """
    qs = [float(q) for q in probabilities]
    grouped = df.groupBy(*by).agg(
        F.percentile_approx(value, qs, accuracy).alias("_vals"),
        F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("v"))
    return (grouped.select(*by, "n", F.explode(pairs).alias("_p"))
            .select(*by, F.col("_p.q").alias("q"), F.col("_p.v").alias("value"), "n"))


def approx_percent_rank(df: DataFrame, value: str, output: str,
                        steps: int = RANK_GRID_STEPS,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Add ``output``, an estimate of the percent rank (rank - 1) / (n - 1) of ``value``.

    ``value`` must be integral and non-NULL. One aggregation finds n and the
    values at the quantiles 0, 1/steps, ..., 1; the share of those cut points
    lying strictly below a value estimates the share of rows below it. The
    estimate depends only on the value, so equal values get equal estimates, and
    it never decreases as the value grows. Its error is about
    2 x (1 / steps + 1 / accuracy). The cut points (steps + 1 numbers) are the
    only data that reach the driver.
    """
    from pyspark.ml.feature import Bucketizer

    grid = [i / steps for i in range(steps + 1)]
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx(value, grid, accuracy).alias("cuts")).collect()[0]
    n, cuts = stats["n"], stats["cuts"] or []
    if n <= 1:
        return df.withColumn(output, F.lit(0.0))
    repeats = Counter(int(c) for c in cuts)
    distinct = sorted(repeats)
    # below[j] = cut points, with repeats, among the j smallest distinct ones.
    below = [0]
    for c in distinct:
        below.append(below[-1] + repeats[c])
    # For integral values, v > c exactly when v >= c + 1, so bucket j holds the
    # values that exceed exactly j distinct cut points.
    splits = [float("-inf")] + [float(c) + 1.0 for c in distinct] + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_vd", outputCol="_b").transform(
        df.withColumn("_vd", F.col(value).cast("double")))
    count_below = F.element_at(F.array(*[F.lit(b) for b in below]),
                               F.col("_b").cast("int") + 1)
    share_below = F.greatest(count_below - 1, F.lit(0)).cast("double") / F.lit(float(steps))
    estimate = F.least(F.lit(1.0), share_below * F.lit(n / (n - 1)))
    return bucketed.withColumn(output, estimate).drop("_vd", "_b")
