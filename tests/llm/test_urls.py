import re

from walletscope.llm import urls


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(str.maketrans(urls.CAPITALS, urls.SMALL)), m[2]) if m else ("", "")
    fit = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


def test_verdicts_equal_a_plain_rule_scan(spark, sf_dir):
    rules = [tuple(r) for r in spark.sql(urls.RULES).collect()]
    odd = [None, "", "nothing", "http://", "HTTP://WWW.Example.ORG", "http://example.org/en/1?x=/es/", "x://org/", "x://borg/",
           "a://b://c.com/de/", "http://a.com/de/\n/x", "http://É.org/es/#a", "http://org?/", "http://..com/fr/", "http://com/f"]
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rows = [tuple(r) for r in pages.collect()] + [(-i, u) for i, u in enumerate(odd)] * 2
    frame = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'clash' host", "1 verdict")
    got = sorted((tuple(r) for r in urls.judge_urls(frame, spark.sql(urls.RULES)).collect()), key=str)
    assert got == sorted(((i, *plain(u, rules)) for i, u in rows), key=str)
    assert urls.judge_urls(frame.limit(0), spark.sql(urls.RULES)).count() == 0
    assert urls.judge_urls(frame, spark.sql(urls.RULES).limit(0)).where("verdict = 'allow'").count() == len(rows)


def test_a_host_of_very_many_labels(spark):
    rules = [("b.org", "/x", "block"), ("a.b.org", "/", "allow"), ("org", "", "block")]
    hosts = ["a." * 100_000 + "b.org", "c." * 100_000 + "b.org", "c." * 100_000 + "org", "a.b.org"]
    rows = [(i, f"http://{host}/x") for i, host in enumerate(hosts)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                            spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {i: plain(url, rules) for i, url in rows}
