"""Payments that failed or were charged twice, what campaigns brought, and what to offer next.

Each job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import ratio
from walletscope.operators.combine import checked_broadcast
from walletscope.operators.sequences import next_match_within, previous_within
from walletscope.plans.quality import normalize_label
from walletscope.plans.rows import fact_rows, is_payment, is_success, merged_rows, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

MINUTE_MICROS = 60 * 1_000_000
RECOVERY_MICROS = 24 * 60 * MINUTE_MICROS
DOUBLE_CHARGE_MICROS = 10 * MINUTE_MICROS
OFFERS = 3


@wallet_query
def failed_payment_recovery(tables: WalletTables) -> DataFrame:
    """Per reason of failure: failed payments, those made good within a day, and the amount of the others.

    A failed payment is made good by a later successful one of the same customer and scenario
    within 24 hours. Restated transactions count with their later status.
    """
    rows = merged_rows(tables, scenario=is_payment(), where=F.col("customer_id").isNotNull())
    judged = next_match_within(rows.where(F.col("status_id").isNotNull()), is_success(), ["customer_id", "scenario_id"],
                               "transaction_time", RECOVERY_MICROS, "_recovered")
    lost = F.when(~F.col("_recovered"), F.coalesce("charged_amount", F.lit(0))).otherwise(0)
    reasons = judged.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("num_failed"), F.count_if("_recovered").alias("num_recovered"),
        F.sum(lost).alias("lost_amount"))
    return reasons.join(tables.small("dim_status"), "status_id", "left").select(
        "status_id", "status_description", "num_failed", "num_recovered",
        ratio("num_recovered", "num_failed").alias("recovery_rate"), "lost_amount")


@wallet_query
def suspected_double_charges(tables: WalletTables) -> DataFrame:
    """Successful payments that repeat an equal one of the same customer within ten minutes.

    Payments are equal if customer, scenario and amount agree. A transaction id counts once among
    them, at its earliest time.
    """
    rows = merged_rows(tables, scenario=is_payment(), where=is_success() & F.col("customer_id").isNotNull()
                       & (F.col("charged_amount") > 0))
    keys = ["customer_id", "scenario_id", "charged_amount"]
    once = rows.groupBy("transaction_id", *keys).agg(F.min("transaction_time").alias("transaction_time"))
    return previous_within(once, keys, "transaction_time", "transaction_id", DOUBLE_CHARGE_MICROS,
                           "previous_transaction_id").select(
        "transaction_id", *keys, "transaction_time", "previous_transaction_id")


@wallet_query
def campaign_performance(tables: WalletTables) -> DataFrame:
    """Per promotion: its payments and cost, customers it won, and those who later paid without any.

    Payments are first reduced to one row for each customer and promotion. What a customer did
    apart from a promotion is then found among these few rows.
    """
    times = [F.count(F.lit(1)).alias("num_payments"), F.min("transaction_time").alias("first_time"),
             F.max("transaction_time").alias("last_time"),
             F.sum(F.coalesce("discount_value", F.lit(0))).alias("total_discount"),
             F.sum(F.coalesce("charged_amount", F.lit(0))).alias("total_charged")]
    used = fact_rows(tables, scenario=is_payment()).groupBy("customer_id", "promotion_id").agg(*times)
    customer = Window.partitionBy("customer_id")
    full_price = F.max(F.when(F.col("promotion_id").isNull(), F.col("last_time")))
    told = used.where("customer_id is not null").select(
        "*", (F.col("first_time") == F.min("first_time").over(customer)).alias("_new"),
        F.coalesce(full_price.over(customer) > F.col("first_time"), F.lit(False)).alias("_later"))
    unknown = used.where("customer_id is null").select("*", F.lit(False).alias("_new"), F.lit(False).alias("_later"))
    return told.unionByName(unknown).where("promotion_id is not null").groupBy("promotion_id").agg(
        F.to_date(F.min("first_time")).alias("first_day"), F.to_date(F.max("last_time")).alias("last_day"),
        F.sum("num_payments").alias("num_payments"), F.count("customer_id").alias("num_customers"),
        F.count_if("_new").alias("new_customers"), F.count_if("_later").alias("later_full_price_customers"),
        F.sum("total_discount").alias("total_discount"), F.sum("total_charged").alias("total_charged"))


def product_similarity(habits: DataFrame) -> DataFrame:
    """(product, other, similarity): customers using both, over the root of the product of both numbers of users.

    ``habits`` has one row for each set of ``products`` that customers use, with its ``num_customers``.
    """
    one = habits.select("num_customers", "products", F.explode("products").alias("product"))
    pairs = one.select("num_customers", "product", F.explode("products").alias("other")).groupBy("product", "other").agg(
        F.sum("num_customers").alias("both"))
    users = pairs.where("product = other")
    similarity = F.col("both") / F.sqrt(F.col("users").cast("double") * F.col("other_users"))
    one_side = checked_broadcast(users.select("product", F.col("both").alias("users")))
    other_side = checked_broadcast(users.select(F.col("product").alias("other"), F.col("both").alias("other_users")))
    return (pairs.where("product != other").join(one_side, "product").join(other_side, "other")
            .select("product", "other", similarity.alias("similarity")))


@wallet_query
def cross_sell_offers(tables: WalletTables) -> DataFrame:
    """Per paying customer, the three products they don't use yet that fit best to those they use.

    A product's score is the sum of its similarities to the customer's products. Many customers
    use the same products, so scores are computed once for each such set and then handed out.
    """
    label = normalize_label(F.col("sub_category"))
    rows = with_scenario(tables, fact_rows(tables, distinct=False, scenario=is_payment()), ["sub_category"])
    used = rows.select("customer_id", label.alias("product")).where("customer_id is not null and product != ''")
    # The labels of the scenario dimension bound the set of one customer.
    customers = used.groupBy("customer_id").agg(F.array_sort(F.collect_set("product")).alias("products")).checkpoint()
    habits = customers.groupBy("products").agg(F.count(F.lit(1)).alias("num_customers")).checkpoint()
    similar = product_similarity(habits).checkpoint()
    scores = (habits.select("products", F.explode("products").alias("product")).join(checked_broadcast(similar), "product")
              .where(~F.array_contains("products", F.col("other")))
              .groupBy("products", "other").agg(F.round(F.sum("similarity"), 6).alias("score")).where("score > 0"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("_order"), F.col("other").alias("product"), "score")))
    offers = scores.groupBy("products").agg(F.slice(ranked, 1, OFFERS).alias("offers"))
    return customers.join(offers, "products").select("customer_id", F.posexplode("offers").alias("_at", "_offer")).select(
        "customer_id", (F.col("_at") + 1).alias("position"), "_offer.product", "_offer.score")


PAYMENTS = {
    "failed_payment_recovery": failed_payment_recovery,
    "suspected_double_charges": suspected_double_charges,
    "campaign_performance": campaign_performance,
    "cross_sell_offers": cross_sell_offers,
}
