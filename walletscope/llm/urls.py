"""URL filtering by host-suffix and path-prefix rules.

Each URL is expanded into the rules that could fit it: every parent domain of its host that has as many labels as
some rule's host, with every start of its path that is as long as some rule's path. These expressions meet the rules in an equi-join on
a short hash; the full digest confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict on a URL that no rule fits.
DEFAULT = "allow"
#: Hex digits of a digest that rules and expressions are joined on.
SHORT = 8
RULES = """
SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """Text between ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the host to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _depth(host: Column) -> Column:
    """Number of labels of a host."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = DEFAULT) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all subdomains
    if the path starts with the rule's. The longest rule wins; of equally long ones that with the
    longer host, then a block. Rules with a null part fit nothing. Repeated rows are judged each.
    """
    known = rules.select(
        F.translate("host", CAPITALS, SMALL).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict")).where("rule_host is not null and rule_path is not null")
    lengths = sorted(r[0] for r in known.select(F.length("rule_path")).distinct().collect())
    depths = sorted(r[0] for r in known.select(_depth(F.col("rule_host"))).distinct().collect())
    known = (known.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("short", F.substring("digest", 1, SHORT)))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        F.col(url_column).alias("url"))
    host = url_host(F.col("url"))
    expressions = (
        urls.select("row", "id", "url", host.alias("host"), _depth(host).alias("depth"), url_path(F.col("url")).alias("path"))
        .select("row", "id", "url", "path", F.explode_outer(F.transform(
            F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda n: n <= F.col("depth")),
            lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))).alias("suffix"))
        .select("row", "id", "url", "suffix", F.explode_outer(F.transform(
            F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
            lambda n: F.substring(F.col("path"), F.lit(1), n))).alias("start"))
        .withColumn("own_digest", _digest(F.col("suffix"), F.col("start")))
        .withColumn("short", F.when(F.col("start").isNotNull(), F.substring("own_digest", 1, SHORT))))
    fits = F.col("own_digest") == F.col("digest")
    rank = F.when(fits, F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")))
    judged = (expressions.join(known, "short", "left").groupBy("row", "id", "url")
              .agg(F.max(rank).alias("best")))
    return judged.select(F.col("id").alias(id_column), url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"), "best.rule",
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by the rules of this crawl."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.sql(RULES))
