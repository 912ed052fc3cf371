"""Customer models trained with Spark ML on per-customer features.

* ``rfm_kmeans_clusters`` groups Telco Card payers into four clusters of
  standardized log recency, frequency and monetary value.
* ``churn_propensity_model`` scores 2019 customers by their chance of having
  no successful transaction in 2020, from their 2019 behaviour.
* ``customer_lifetime_value`` predicts each paying customer's spend over the
  next year from the year before.

Features are one aggregation per customer (combined map-side, so a very active
account costs one partial state per task); the models themselves train with
Spark ML's distributed optimisers. The feature tables are checkpointed before
training because the optimisers scan them many times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.operators.clustering import kmeans_fixed_point, nearest_center
from walletscope.plans.reports import rfm_table
from walletscope.plans.rows import PAYMENT, fact_rows, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

CLUSTERS = 4
KMEANS_SEED = 7
RFM_FEATURES = ["x1", "x2", "x3"]


def standardized(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each column minus its mean, over its population standard deviation.

    A constant column becomes 0. Means and deviations come from one
    aggregation and are applied as literals.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = df
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd))
    return out


@wallet_query
def rfm_kmeans_clusters(tables: WalletTables) -> DataFrame:
    """Four k-means clusters of Telco Card payers by standardized log R, F and M.

    Customers are the RFM table's, less the NULL customer and monetary below 1.
    Clusters are a Lloyd fixed point (each customer nearest its own cluster's
    mean) and are numbered by ascending mean of the log monetary feature.
    """
    metrics = rfm_table(tables).where(
        F.col("customer_id").isNotNull() & (F.col("monetary") >= 1))
    raw = metrics.select(
        "customer_id",
        F.log1p(F.greatest(F.col("recency"), F.lit(0)).cast("double")).alias("x1"),
        F.log(F.col("frequency").cast("double")).alias("x2"),
        F.log(F.col("monetary").cast("double")).alias("x3"))
    points = standardized(raw, RFM_FEATURES).checkpoint()
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(None).cast("int"))
    centers = kmeans_fixed_point(points, RFM_FEATURES, CLUSTERS, seed=KMEANS_SEED)
    # Number clusters by ascending mean x3 (then x1, x2 for exact ties).
    order = sorted(range(len(centers)), key=lambda i: (centers[i][2], centers[i][0],
                                                       centers[i][1]))
    renumbered = [centers[i] for i in order]
    return points.select("customer_id", *RFM_FEATURES,
                         nearest_center(RFM_FEATURES, renumbered).alias("cluster"))


# A year's days as bits of so many numbers.
DAY_MARKS = 6


def _habits(rows: DataFrame) -> DataFrame:
    """Per customer, category and year: rows, amount, first and last day, and marks of the months and days with rows.

    Marks are combined bit by bit, so distinct months and days are counted without shuffling one row for each.
    """
    day, in_year = F.to_date("transaction_time"), F.dayofyear("transaction_time") - 1

    def mark(bit: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit)

    days = [F.bit_or(F.when(F.floor(in_year / 64) == i, mark(in_year % 64))).alias(f"days_{i}") for i in range(DAY_MARKS)]
    return rows.groupBy("customer_id", "category", F.year("transaction_time").alias("year")).agg(
        F.count(F.lit(1)).alias("num_rows"), F.sum("charged_amount").alias("amount"), F.min(day).alias("first_day"),
        F.max(day).alias("last_day"), F.bit_or(mark(F.month("transaction_time"))).alias("months"), *days)


def _num_marked(columns: list[str], condition: Column) -> Column:
    """Aggregate: the different marks in ``columns`` of the rows with ``condition``."""
    return sum((F.coalesce(F.bit_count(F.bit_or(F.when(condition, F.col(c)))), F.lit(0)) for c in columns), F.lit(0)).cast("long")


DAYS = [f"days_{i}" for i in range(DAY_MARKS)]


def _days_to(end: dt.date, column: Column) -> Column:
    return F.datediff(F.lit(end), column)


CHURN_FEATURES = ["recency_days", "active_days", "num_rows", "total_amount",
                  "num_categories", "tenure_days"]
CHURN_TRAIN_YEAR, CHURN_LABEL_YEAR = 2019, 2020
# Customers whose id is 0 modulo this are held out for testing.
HOLDOUT_MODULUS = 5


def churn_features(tables: WalletTables) -> DataFrame:
    """Per 2019 customer: label (no successful row dated 2020) and 2019 behaviour."""
    rows = fact_rows(tables, time_years=(CHURN_TRAIN_YEAR, CHURN_LABEL_YEAR)).where(
        F.col("customer_id").isNotNull())
    rows = _habits(with_scenario(tables, rows, ["category"]))
    in_2019 = F.col("year") == CHURN_TRAIN_YEAR
    in_2020 = F.col("year") == CHURN_LABEL_YEAR
    year_end = dt.date(CHURN_TRAIN_YEAR, 12, 31)

    def when_2019(c):
        return F.when(in_2019, c)

    per_customer = rows.groupBy("customer_id").agg(
        F.max(in_2019.cast("int")).alias("_seen_2019"),
        F.max(in_2020.cast("int")).alias("_seen_2020"),
        F.max(when_2019(F.col("last_day"))).alias("_last"),
        F.min(when_2019(F.col("first_day"))).alias("_first"),
        _num_marked(DAYS, in_2019).alias("active_days"),
        F.sum(when_2019(F.col("num_rows"))).alias("num_rows"),
        F.coalesce(F.sum(when_2019(F.col("amount"))), F.lit(0)).alias("total_amount"),
        F.count(when_2019(F.col("category"))).alias("num_categories"))
    return (per_customer.where(F.col("_seen_2019") == 1)
            .select("customer_id",
                    (F.coalesce(F.col("_seen_2020"), F.lit(0)) == 0).cast("int").alias("label"),
                    _days_to(year_end, F.col("_last")).cast("double").alias("recency_days"),
                    F.col("active_days").cast("double"), F.col("num_rows").cast("double"),
                    F.col("total_amount").cast("double"),
                    F.col("num_categories").cast("double"),
                    F.datediff("_last", "_first").cast("double").alias("tenure_days")))


def _log_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """log(1 + max(x, 0)) of each column: counts and amounts are heavy-tailed."""
    for c in columns:
        df = df.withColumn(c, F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    return df


def _logistic_pipeline(train: DataFrame, columns: list[str]):
    assembler = VectorAssembler(inputCols=columns, outputCol="_raw")
    assembled = assembler.transform(train)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=1e-4).fit(scaler.transform(assembled))

    def score(df: DataFrame) -> DataFrame:
        return model.transform(scaler.transform(assembler.transform(df)))
    return score


def _auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                              labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored)


@wallet_query
def churn_propensity_model(tables: WalletTables) -> DataFrame:
    """Churn probability of each held-out 2019 customer, from logistic regression.

    Customers with id = 0 modulo 5 are held out; the rest train. Inside the
    training customers a second split (by a hash of the id) chooses between
    the full feature set and recency alone by validation AUC, so the richer
    model is kept only when it ranks unseen customers better; the chosen
    feature set is then refit on all training customers.
    """
    features = _log_features(churn_features(tables), CHURN_FEATURES)
    features = features.withColumn("label", F.col("label").cast("double")).checkpoint()
    holdout = F.pmod(F.col("customer_id"), F.lit(HOLDOUT_MODULUS)) == 0
    train, test = features.where(~holdout), features.where(holdout)
    columns = CHURN_FEATURES
    in_validation = F.pmod(F.xxhash64("customer_id"), F.lit(4)) == 0
    fit_part, validation = train.where(~in_validation), train.where(in_validation)
    labels = {r.label for r in validation.select("label").distinct().collect()}
    fit_labels = {r.label for r in fit_part.select("label").distinct().collect()}
    if len(labels) == 2 and len(fit_labels) == 2:
        full = _auc(_logistic_pipeline(fit_part, CHURN_FEATURES)(validation))
        recency = _auc(_logistic_pipeline(fit_part, ["recency_days"])(validation))
        if recency > full:
            columns = ["recency_days"]
    if train.isEmpty():
        return test.select("customer_id", F.col("label").cast("int"),
                           F.lit(None).cast("double").alias("churn_probability"))
    scored = _logistic_pipeline(train, columns)(test)
    return scored.select("customer_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("churn_probability"))


CLV_FEATURES = ["recency_days", "active_days", "num_payments", "spend", "num_categories",
                "active_months"]
CLV_COLUMNS = ["customer_id", *CLV_FEATURES, "predicted_spend_next_year"]


def _year_features(year: int, prefix: str) -> list[Column]:
    """Aggregates of what customers paid for in one calendar year, as of the year's last day."""
    inside = F.col("year") == year

    def when_in(c):
        return F.when(inside, c)

    end = dt.date(year, 12, 31)
    return [
        _days_to(end, F.max(when_in(F.col("last_day")))).alias(f"{prefix}recency_days"),
        _num_marked(DAYS, inside).alias(f"{prefix}active_days"),
        F.coalesce(F.sum(when_in(F.col("num_rows"))), F.lit(0)).alias(f"{prefix}num_payments"),
        F.coalesce(F.sum(when_in(F.col("amount"))), F.lit(0)).alias(f"{prefix}spend"),
        F.count(when_in(F.col("category"))).alias(f"{prefix}num_categories"),
        _num_marked(["months"], inside).alias(f"{prefix}active_months"),
    ]


def spend_model(train: DataFrame, features: list[str], target: str):
    """Two-part model of next-year spend: P(spend > 0) x E[spend | spend > 0].

    The first part is a logistic regression; the second a linear regression
    of log spend over customers who spent, turned back into amounts with
    Duan's smearing factor (the mean of exp(residual)), which corrects the
    downward bias of exponentiating a predicted log. Returns
    ``score(df, feature_columns)`` giving ``predicted`` per row.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    assembled = assembler.transform(train).withColumn(
        "_spent", (F.col(target) > 0).cast("double")).checkpoint()
    spenders = assembled.where(F.col("_spent") == 1).withColumn(
        "_log_spend", F.log(F.col(target).cast("double")))
    retained = LogisticRegression(featuresCol="features", labelCol="_spent", maxIter=100,
                                  regParam=1e-4).fit(assembled)
    amount = LinearRegression(featuresCol="features", labelCol="_log_spend", regParam=1e-3,
                              solver="normal").fit(spenders)
    smear = amount.transform(spenders).agg(
        F.avg(F.exp(F.col("_log_spend") - F.col("prediction")))).first()[0] or 1.0

    def score(df: DataFrame, columns: list[str]) -> DataFrame:
        vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(df)
        with_p = retained.transform(vectors).withColumn(
            "_p_spend", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction")
        return amount.transform(with_p).withColumn(
            "predicted", F.col("_p_spend") * F.lit(smear) * F.exp("prediction"))
    return score


@wallet_query
def customer_lifetime_value(tables: WalletTables) -> DataFrame:
    """Predicted successful Payment spend over the next year for each paying customer.

    One aggregation gives, per customer, the 2019 features, the 2020 spend and
    the 2020 features. The two-part spend model is trained on customers who
    paid in 2019 (target: their 2020 spend) and applied to the 2020 features
    to predict 2021. A customer with no 2020 payment keeps a recency measured
    from their last payment, which can exceed a year.
    """
    rows = fact_rows(tables, scenario=F.col("transaction_type") == PAYMENT,
                     time_years=(2019, 2020)).where(F.col("customer_id").isNotNull())
    per_customer = _habits(with_scenario(tables, rows, ["category"])).groupBy("customer_id").agg(
        F.max("last_day").alias("_last"), *_year_features(2019, "y19_"), *_year_features(2020, "y20_"))
    # Scoring recency counts from the last payment of either year.
    per_customer = per_customer.withColumn(
        "y20_recency_days", _days_to(dt.date(2020, 12, 31), F.col("_last")))
    logged = per_customer
    for prefix in ("y19_", "y20_"):
        logged = _log_features(logged.select(
            "*", *[F.col(f"{prefix}{c}").cast("double").alias(f"_l{prefix}{c}")
                   for c in CLV_FEATURES]), [f"_l{prefix}{c}" for c in CLV_FEATURES])
    logged = logged.checkpoint()

    train = logged.where(F.col("y19_num_payments") > 0)
    score = spend_model(train, [f"_ly19_{c}" for c in CLV_FEATURES], "y20_spend")
    return score(logged, [f"_ly20_{c}" for c in CLV_FEATURES]).select(
        "customer_id", *[F.col(f"y20_{c}").alias(c) for c in CLV_FEATURES],
        F.col("predicted").alias("predicted_spend_next_year"))


MODELS = {
    "rfm_kmeans_clusters": rfm_kmeans_clusters,
    "churn_propensity_model": churn_propensity_model,
    "customer_lifetime_value": customer_lifetime_value,
}
