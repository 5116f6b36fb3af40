"""Profiles over time and per person, nested user records, order dates and legs, and the
run from URLs to reports, on small inputs made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from sluice.plans import orders, profiles
from sluice.plans.fetches import fetch_targets
from sluice.plans.refresh import refresh_reports
from sluice.sources.fetch import FetchResult
from sluice.sources.responses import classify_responses, land_user_records, read_user_objects

RECORD = (
    "response_id long, pos int, fetched_at timestamp, username string, email string, gender string, city string, "
    "state string, last string, phone string, registered long, dob long"
)


def record(response_id, day, username, email=None, phone=None, city=None, pos=0, hour=0):
    at = dt.datetime(2021, 3, day, hour, tzinfo=dt.timezone.utc)
    return (response_id, pos, at, username, email, None, city, None, None, phone, None, None)


def test_profile_history(spark):
    rows = [
        record(1, 1, "ann", city="A"),
        record(2, 1, "ann", city="A", hour=5),  # no change on the same day
        record(3, 2, "ann", city="A"),  # no change on the next day
        record(4, 3, "ann", city="X", pos=0),  # hidden by the larger position at the same instant
        record(4, 3, "ann", city="B", pos=1),
        record(5, 4, "ann", city=None),
        record(6, 5, "ann", city="A"),  # earlier values again
        record(7, 1, "Ann", city=None),
        record(8, 1, None, city="A"),
    ]
    found = profiles.user_profile_history(spark.createDataFrame(rows[::-1], RECORD)).collect()
    got = sorted((r.username, r.version, r.city, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found)
    assert got == [("Ann", 1, None, 1, None), ("ann", 1, "A", 1, 3), ("ann", 2, "B", 3, 4), ("ann", 3, None, 4, 5), ("ann", 4, "A", 5, None)]


def test_person_profiles_take_the_newest_known_values(spark):
    rows = [
        record(1, 1, "b", email="x@e", city="old"),
        record(2, 2, "a", email="x@e", phone="1", city=""),
        record(3, 3, "b", phone="2"),
        record(4, 1, "c"),
        record(5, 1, None, email="x@e"),
    ]
    got = {r.cluster_id: r for r in profiles.person_profiles(spark.createDataFrame(rows, RECORD)).collect()}
    assert set(got) == {"a", "c"}
    assert (got["a"].usernames, got["a"].email, got["a"].phone, got["a"].city, got["a"].records) == (["a", "b"], "x@e", "2", "", 3)
    assert (got["a"].first_seen.day, got["a"].last_seen.day, got["c"].email) == (1, 3, None)


def test_stored_profiles_change_only_with_new_records(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([record(1, 1, "a", city="A"), record(1, 1, "b", city="B", pos=1)], RECORD)
    for _ in range(2):
        profiles.store_profiles(first, path)
        assert os.listdir(path).count("version=1") == 1 and "version=2" not in os.listdir(path)
    profiles.store_profiles(spark.createDataFrame([record(2, 2, "a", city="C")], RECORD), path)
    version, table = profiles.stored_profiles(spark, path)
    assert version == 2 and {(r.username, r.city) for r in table.collect()} == {("a", "C"), ("b", "B")}


def test_nested_user_records_agree_with_flat_ones(spark, small):
    body = json.dumps(
        {"results": [{"user": {"name": None, "location": {"zip": "12", "city": "c"}, "dob": 5}}, {"user": 1}, {"user": {"name": {"last": "l"}}}]}
    )
    made = read_user_objects(spark.createDataFrame([(1, body)], "response_id long, body string")).orderBy("pos").collect()
    assert [(r.pos, r.name, r.location, r.dob) for r in made] == [(0, None, (None, "c", None, None), 5), (2, (None, None, "l"), None, None)]
    responses = spark.read.parquet(os.path.join(small, "user_responses.parquet"))
    flat = land_user_records(responses).select("response_id", "pos", "email", "city", "state", "last", "registered")
    nested = read_user_objects(responses).select("response_id", "pos", "email", "location.city", "location.state", "name.last", "registered")
    assert flat.exceptAll(nested).isEmpty() and nested.exceptAll(flat).isEmpty()


def test_long_bodies_and_repeated_keys_are_read(spark):
    long = '{"results":[{"user":{"username":"u","about":"' + "x" * 21_000_000 + '"}}]}'
    twice = '{"results":[{"user":{"username":"a","username":"b"}},{"user":{"username":"c"}}]}'
    responses = spark.createDataFrame([(1, 200, long), (2, 200, twice)], "response_id long, status int, body string")
    assert {(r.response_id, r.outcome, r.n_records) for r in classify_responses(responses).collect()} == {(1, "ok", 1), (2, "ok", 2)}
    assert {(1, "u"), (2, "b"), (2, "c")} == {(r.response_id, r.username) for r in land_user_records(responses).collect()}


def test_a_user_that_repeats_a_key_keeps_its_other_fields(spark):
    # Made-up records: a repeated key in the user, in a nested object and beside the user.
    user = '{"username":"a","phone":"1","phone":"2","registered":5,"dob":"6","cell":"7","name":{"last":"L"},"location":{"city":"x","city":"y","zip":12}}'
    elements = [f'{{"user":{user}}}', '{"seed":1,"seed":2,"user":{"username":"b"}}', '{"user":null,"user":null}', '{"user":3,"seed":1,"seed":1}']
    responses = spark.createDataFrame([(1, 200, '{"results":[' + ",".join(elements) + "]}")], "response_id long, status int, body string")
    rows = sorted(land_user_records(responses).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.username) for r in rows] == [(0, "a"), (1, "b")]
    assert (rows[0].phone, rows[0].registered, rows[0].dob, rows[0]["last"], rows[0].city) == ("2", 5, None, "L", "y")
    nested = read_user_objects(responses).where("pos = 0").first()
    assert (nested.cell, nested.location.zip, nested.location.city, nested.name.last, nested.name.first) == ("7", 12, "y", "L", None)


def order_line(**fields):
    return "\t".join(str(fields.get(f"f{i}", "")) for i in range(29))


def test_recovered_departure_dates(spark, tmp_path):
    lines = [
        order_line(f0="7/30/2015", f6="30Jul15", f20="2015-07-30", f8="A-B"),
        order_line(f0="2/30/2015", f6="30Jul15", f8="A-B"),
        order_line(f0="junk", f20="2015-07-31", f8="A-B"),
        order_line(f0="7/30/2015", f20="2015-07-31", f8="A-B"),
        order_line(f6="junk", f8="A-B"),
        order_line(f0="7/30/2015"),
    ]
    recovered = orders.recover_departure_dates(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    assert sorted(tuple(r) for r in recovered.collect()) == [
        (0, "2015-07-30", 0, False),
        (1, "2015-07-30", 6, False),
        (2, "2015-07-31", 20, False),
        (3, "2015-07-30", 0, True),
        (4, None, None, False),
    ]
    orders.publish_departure_dates(recovered, str(tmp_path / "dates"))
    assert [r.line_id for r in spark.read.parquet(str(tmp_path / "dates" / "conflict=true")).collect()] == [3]


def test_leg_traffic(spark):
    routes = [("KVX-TRQ-KVX", 2), ("A--B-C", None), ("A-B-A-B", -1), ("A", 5), ("", 1), (None, 1), ("-", 1), ("KVX-TRQ", 3)]
    legs = orders.leg_traffic(spark.createDataFrame(routes, "destination_route string, no_pax int"))
    assert {tuple(r) for r in legs.collect()} == {("KVX", "TRQ", 2, 5), ("TRQ", "KVX", 1, 2), ("A", "B", 3, -2), ("B", "C", 1, None), ("B", "A", 1, -1)}


def test_missing_numbers_are_written_as_null(spark, tmp_path):
    orders.publish_clean_orders(spark.createDataFrame([(1, float("nan")), (2, 0.0)], "line_id long, no_pax double"), str(tmp_path / "o"))
    written = [json.loads(line) for f in glob.glob(str(tmp_path / "o" / "part-*")) for line in open(f, encoding="utf-8")]
    assert sorted(written, key=lambda r: r["line_id"]) == [{"line_id": 1, "no_pax": None}, {"line_id": 2, "no_pax": 0.0}]


def test_refresh_goes_from_urls_to_reports(spark, tmp_path):
    page = (
        "<table><tr><th>Bank NameBank</th><th>CityCity</th><th>StateSt</th></tr>"
        "<tr><td>First</td><td>Ames</td><td>IA</td></tr><tr><td>Second</td><td>Lee</td><td>FL</td></tr></table>"
    )
    users = '{"results":[{"user":{"username":"a","email":"a@x.example","gender":"f","location":{"state":"s"}}},{"seed":1}]}'

    def fake(url: str) -> FetchResult:
        # Stands in for the remote sites.
        if url.endswith("down"):
            raise RuntimeError("down")
        return FetchResult(200, {"banks": page, "users": users, "none": "<p>none</p>"}[url.rsplit("/", 1)[1]], None)

    urls = [(1, "bank_list", "banks"), (2, "bank_list", "none"), (3, "bank_list", "down"), (4, "user_api", "users"), (5, "user_api", "down"), (6, "user_api", "none"), (7, "other", "banks")]
    requests = spark.createDataFrame([(i, s, f"https://h.example/{u}") for i, s, u in urls], "target_id long, source string, url string")
    found = refresh_reports(requests, str(tmp_path), lambda wanted: fetch_targets(wanted, fetcher=fake), as_of="2021-03-11T03:14:39Z")
    assert {tuple(r) for r in found.collect()} == {
        (1, "bank_list", "ok", 2),
        (2, "bank_list", "empty", 0),
        (3, "bank_list", "missing", 0),
        (4, "user_api", "ok", 1),
        (5, "user_api", "missing", 0),
        (6, "user_api", "invalid", 0),
    }
    report = "".join(open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "bank_report" / "*" / "part-*")))
    assert "First" in report and "Second" not in report
    counts = glob.glob(str(tmp_path / "provider_counts" / "part-*.csv"))
    assert [open(f, encoding="utf-8").read().split() for f in counts] == [["gender,email_provider,count", "f,x.example,1"]]
    assert [r.username for r in spark.read.parquet(str(tmp_path / "profiles")).collect()] == ["a"]
    assert spark.read.parquet(str(tmp_path / "answers")).count() == 6


def test_row_numbers_read_their_input_once(spark):
    from pyspark.sql import functions as F

    from sluice.operators.row_index import with_row_index

    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        seen.add(1)
        return x

    assert with_row_index(spark.range(100).select(counted("id").alias("id")), [F.col("id")]).count() == 100
    assert seen.value == 100
