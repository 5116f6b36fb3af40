"""Publishing paths: landing with quarantine, the profile merge, and the command line."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from comparing import as_multiset
from sluice.__main__ import main
from sluice.plans import users
from sluice.sources.responses import land_user_records


def test_land_writes_records_once_and_quarantines(spark, small, tmp_path):
    responses = spark.read.parquet(os.path.join(small, "user_responses.parquet"))
    records = users.land(responses, str(tmp_path / "records"), str(tmp_path / "quarantine"))
    expected = land_user_records(responses, keep=("response_id", "fetched_at"))
    assert as_multiset(records.select(*expected.columns).collect()) == as_multiset(expected.collect())
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert set(r.outcome for r in quarantine.collect()) <= {"missing", "invalid", "error"}


def test_profile_merge_is_idempotent_and_keeps_untouched_usernames(spark, data_root):
    responses = spark.read.parquet(os.path.join(data_root, "odd", "user_responses.parquet"))
    records = land_user_records(responses, keep=("response_id", "fetched_at")).cache()
    ids = sorted(r.response_id for r in records.select("response_id").distinct().collect())
    older = records.where(F.col("response_id") < ids[len(ids) // 2])
    newer = records.where(F.col("response_id") >= ids[len(ids) // 2])
    table = users.merge_profiles(None, older)
    table = users.merge_profiles(table, newer)
    full = users.latest_user_profiles(records)
    assert as_multiset(table.drop("pos").collect()) == as_multiset(full.collect())
    again = users.merge_profiles(table, newer)
    assert as_multiset(again.collect()) == as_multiset(table.collect())
    # A response merged in two parts still keeps its record with the larger position.
    split = users.merge_profiles(users.merge_profiles(None, records.where(F.col("pos") % 2 == 1)), records.where(F.col("pos") % 2 == 0))
    assert as_multiset(split.drop("pos").collect()) == as_multiset(full.collect())


def test_command_line_jobs(spark, small, tmp_path):
    as_of = "2021-03-11T03:14:39Z"
    main(["user-exports", "--tables", small, "--out", str(tmp_path / "users"), "--as-of", as_of])
    csv = glob.glob(str(tmp_path / "users" / "provider_counts" / "part-*.csv"))
    assert len(csv) == 1 and open(csv[0], encoding="utf-8").readline().strip() == "gender,email_provider,count"
    profiles = spark.read.parquet(str(tmp_path / "users" / "profiles"))
    stamps = {r.current_time for r in profiles.select("current_time").distinct().collect()}
    assert [s.isoformat() for s in stamps] == ["2021-03-11T11:14:39"]
    folders = {}
    for f in glob.glob(str(tmp_path / "users" / "profiles" / "*" / "*" / "*.parquet")):
        folders.setdefault(os.path.dirname(f), []).append(f)
    assert folders and all(len(v) == 1 for v in folders.values())

    main(["bank-report", "--tables", small, "--out", str(tmp_path / "banks"), "--as-of", as_of, "--page-size", "20"])
    pages = glob.glob(str(tmp_path / "banks" / "pages" / "page_no=*" / "part-*"))
    assert pages and all(open(p, encoding="utf-8").read().startswith("<!DOCTYPE html>") for p in pages)

    main(["clean-orders", "--tables", small, "--out", str(tmp_path / "orders")])
    first = open(glob.glob(str(tmp_path / "orders" / "orders" / "part-*.json"))[0], encoding="utf-8").readline()
    assert list(json.loads(first))[:3] == ["line_id", "departure_date", "country_code"]
