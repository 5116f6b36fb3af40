"""Restart safety: file-by-file cleaning and the streaming jobs, stopped and resumed."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from comparing import as_multiset
from sluice.plans.orders import clean_orders
from sluice.plans.users import provider_counts, user_records
from sluice.streaming import incremental, packed_feed
from sluice.streaming import responses as response_streams
from sluice.streaming.published import publish, read_published


def test_incremental_resumes_without_gaps_or_repeats(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    assert len(files) >= 3
    out = str(tmp_path / "inc")
    # A first run stops after two files.
    assert incremental.run_incremental(lines, out, files=files[:2]) == files[:2]
    # A crash after a file's rows were written but before it was recorded as finished.
    incremental.clean_files(lines, [files[2]], out)
    published = incremental.published_orders(spark, out)
    assert published.count() == clean_orders(lines.where(F.col("source_file").isin(files[:2])).select("line_id", "line")).count()
    # The resumed run redoes only unfinished files, in another order.
    done = incremental.run_incremental(lines, out, files=list(reversed(files)))
    assert set(done) == set(files[2:])
    assert incremental.run_incremental(lines, out) == []
    published = incremental.published_orders(spark, out)
    expected = clean_orders(lines.select("line_id", "line"))
    assert published.columns == expected.columns
    assert as_multiset(published.collect()) == as_multiset(expected.collect())


def split_feed(spark, small, folder):
    feed = spark.read.parquet(f"{small}/packed_orders.parquet")
    ids = [r.record_id for r in feed.select("record_id").distinct().orderBy("record_id").collect()]
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3]]
    parts = [
        feed.where(F.col("record_id") < cuts[0]),
        feed.where((F.col("record_id") >= cuts[0]) & (F.col("record_id") < cuts[1])),
        # A redelivery of early messages arrives again in the last file.
        feed.where(F.col("record_id") >= cuts[1]).unionByName(feed.where(F.col("record_id") < cuts[0]).limit(5)),
    ]
    paths = []
    for i, part in enumerate(parts):
        staging = os.path.join(str(folder), f"staging{i}")
        part.coalesce(1).write.parquet(staging)
        paths.append(staging)
    return feed, paths


def move_in(paths, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, staging in enumerate(paths[:upto]):
        for f in os.listdir(staging):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(source, f"part{i}.parquet")):
                shutil.copy(os.path.join(staging, f), os.path.join(source, f"part{i}.parquet"))


def test_provider_count_stream_restart(spark, small, tmp_path):
    responses = spark.read.parquet(f"{small}/user_responses.parquet")
    ids = sorted(r.response_id for r in responses.select("response_id").collect())
    source = str(tmp_path / "responses")
    half = ids[len(ids) // 2]
    responses.where(F.col("response_id") < half).coalesce(1).write.parquet(os.path.join(source, "a"))
    table, ck, qsink, qck = (str(tmp_path / n) for n in ("counts", "ck", "quarantine", "qck"))

    def run():
        stream = response_streams.response_stream(spark, source + "/*")
        response_streams.start_provider_counts(stream, table, ck).awaitTermination()
        response_streams.start_quarantine(response_streams.response_stream(spark, source + "/*"), qsink, qck).awaitTermination()

    run()
    responses.where(F.col("response_id") >= half).coalesce(1).write.parquet(os.path.join(source, "b"))
    run()
    run()
    got = read_published(spark, table).select("gender", "email_provider", "count")
    expected = provider_counts(user_records(responses))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_packed_stream_keeps_messages_that_come_weeks_late(spark, tmp_path):
    # Made-up messages: the third arrived weeks before the newest but its file comes last.
    def deliver(name, rows):
        text = "|".join(["AU", "en", "", "", "AB12", "02Jan16", "", "MEL-SYD"] + [""] * 17)
        frame = spark.createDataFrame([(i, text, day) for i, day in rows], "record_id long, record string, day string")
        frame = frame.select("record_id", F.to_timestamp("day").alias("received_at"), "record")
        frame.coalesce(1).write.parquet(os.path.join(source, name))

    source, sink, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    deliver("a", [(1, "2015-03-01")])
    deliver("b", [(2, "2015-05-20"), (4, "2015-05-21")])

    def run():
        packed_feed.start_clean_feed(packed_feed.feed_stream(spark, source + "/*", 1), sink, ck).awaitTermination()

    run()
    deliver("c", [(3, "2015-04-02"), (1, "2015-06-30"), (4, "2015-05-21")])
    run()
    assert sorted(r.record_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4]


def test_readers_get_the_newest_whole_version(spark, tmp_path):
    table = str(tmp_path / "table")
    for version, rows in [(9, [1, 2]), (10, [3]), (10, [3, 4])]:  # the last batch is written twice, as after a crash
        publish(spark.createDataFrame([(r,) for r in rows], "n int").repartition(3), table, version)
    assert sorted(r.n for r in read_published(spark, table).collect()) == [3, 4]
