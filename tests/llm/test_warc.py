import datetime as dt
import hashlib

from walletscope.llm import warc
from walletscope.session import fresh_work_path


def test_archives_round_trip_with_revisits(spark):
    long = "é<p>" * 300
    tricky = "WARC/1.0\r\nContent-Length: 5\r\n\r\nWARC/1.0\r\n" * 40
    pages = {1: long, 2: "short", 3: "short", 4: None, 5: long, 6: tricky, 7: tricky + "\r\n\r\n", 8: long, 9: "",
             10: "\r\n\r\nWARC/1.0\r\n", 11: tricky}
    frame = spark.createDataFrame([(i, f"http://x/{i}\r\nWARC-Type: no" if i % 3 else None, h, 0) for i, h in pages.items()],
                                  "page_id long, url string, html string, bytes int")
    path = fresh_work_path(spark, "test-archives")
    warc.write_archives(frame.repartition(3), path)
    records = warc.read_archives(spark, path)
    rows = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert set(rows) == set(pages)
    revisits = {1: 8, 5: 8, 6: 11}
    for i, html in pages.items():
        data = (html or "").encode()
        assert rows[i].digest == "sha1:" + hashlib.sha1(data).hexdigest()
        assert rows[i].length == len(data)
        assert rows[i].type == ("revisit" if i in revisits else "response")
        assert rows[i].payload == (None if i in revisits else data)
        assert rows[i].refers_to == (f"<urn:page:{revisits[i]}>" if i in revisits else None)
    whole = {int(r.record_id[10:-1]): r.payload for r in warc.resolve_revisits(records).collect()}
    assert whole == {i: (h or "").encode() for i, h in pages.items()}


def test_dates_are_utc_and_very_long_or_repeated_pages_stay_whole(spark):
    pages = [(1, "http://x/", "é" * 3_000_000), (2, None, "b" * 2_000), (2, None, "b" * 2_000)]
    frame, zone = spark.createDataFrame(pages, "page_id long, url string, html string"), spark.conf.get("spark.sql.session.timeZone")
    path = fresh_work_path(spark, "test-archives")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(frame, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    records = warc.read_archives(spark, path).collect()
    assert sorted(bytes(r.payload) for r in records) == sorted(html.encode() for *_, html in pages)
    lines = [r.value for r in spark.read.text(path).where("value like 'WARC-Date%'").collect()]
    now = dt.datetime.now(dt.timezone.utc)
    assert len(lines) == 3
    assert all(abs(now - dt.datetime.fromisoformat(line.split(": ")[1].strip())) < dt.timedelta(minutes=30) for line in lines)


def test_empty_table_and_odd_pages(spark, data_root):
    path = fresh_work_path(spark, "test-archives")
    pages = spark.read.parquet(str(data_root / "odd" / "pages.parquet"))
    warc.write_archives(pages.limit(0), path)
    assert warc.read_archives(spark, path).count() == 0
    assert warc.archived_pages(spark, str(data_root / "odd")).count() == pages.count()
