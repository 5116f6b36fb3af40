"""Erased people are gone from everything that is stored about users."""

from __future__ import annotations

import datetime as dt
import json
import os

from sluice.plans.erasure import erase_people
from sluice.plans.users import user_identity_clusters
from sluice.sources.responses import classify_responses, land_user_records

# All people and contacts below are made up for the test.
ANN = {"username": "ann", "email": "ann@x.org", "phone": "1", "gender": "female", "location": {"state": "ohio"}}
ANN_AGAIN = {"username": "ann2", "email": "ann@x.org", "phone": "2"}
NAMELESS = {"email": "other@x.org", "phone": "2"}
BOB = {"username": "bob", "email": "bob@x.org", "phone": "3", "gender": "male", "location": {"state": "iowa"}, "dob": 12345678901}
SHARES_WITH_NAMELESS = {"username": "eve", "email": "other@x.org", "phone": None}


def body(*users):
    return json.dumps({"results": [{"user": u, "seed": "s"} for u in users], "info": {"seed": "s"}})


def responses(spark, *bodies):
    rows = [(i, 200, dt.datetime(2021, 1, i + 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, status int, fetched_at timestamp, body string")


def stored_text(folder):
    """Every value stored below ``folder``, whatever table it is in."""
    import pyarrow.dataset as ds

    texts = []
    for place, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(place, name)
            if name.endswith(".parquet"):
                texts.append(str(ds.dataset(path, format="parquet").to_table().to_pylist()))
            elif name.endswith(".csv"):
                texts.append(open(path).read())
    return "\n".join(texts)


def test_whole_person_goes_from_all_tables(spark, tmp_path):
    repeated = '{"results": [{"user": {"username": "ann", "username": "ann", "email": "ann@x.org"}}, {"user": {"username": "bob", "dob": 5}}]}'
    landed = responses(
        spark, body(ANN, BOB), body(ANN_AGAIN, NAMELESS, SHARES_WITH_NAMELESS), body(ANN)[:60], body(BOB)[:60], repeated, None, body(BOB)
    )
    asked = spark.createDataFrame([("ann",), ("nobody",), (None,)], "username string")
    left = erase_people(landed, asked, str(tmp_path / "new"))
    rows = sorted((r.response_id, r.pos, r.username, r.dob) for r in left.collect())
    assert rows == [(0, 1, "bob", 12345678901), (1, 2, "eve", None), (4, 1, "bob", 5), (6, 0, "bob", 12345678901)]
    text = stored_text(tmp_path / "new")
    assert "bob@x.org" in text and "ann" not in text and "'2'" not in text
    bodies = {r.response_id: r.body for r in spark.read.parquet(str(tmp_path / "new/user_responses")).collect()}
    assert json.loads(bodies[0]) == {"results": [None, {"user": BOB, "seed": "s"}], "info": {"seed": "s"}}
    assert bodies[2] is None and bodies[3] == body(BOB)[:60] and bodies[6] == body(BOB)
    assert {"profile_table", "profile_history", "provider_counts", "profiles", "user_records"} <= set(os.listdir(tmp_path / "new"))

    again = erase_people(spark.read.parquet(str(tmp_path / "new/user_responses")), asked, str(tmp_path / "again"))
    assert sorted(map(str, again.collect())) == sorted(map(str, left.collect()))


def test_no_row_that_stays_shows_an_erased_contact(spark, small, tmp_path):
    stored = spark.read.parquet(f"{small}/user_responses.parquet")
    records = land_user_records(stored)
    first = min(r.response_id for r in classify_responses(stored).collect() if r.outcome == "ok")
    asked = records.where(f"response_id = {first}").select("username")
    clusters = {r.username: r.cluster_id for r in user_identity_clusters(records).collect()}
    hit = {clusters[r.username] for r in asked.collect() if r.username is not None}
    rows = records.collect()
    gone = [r for r in rows if r.username is not None and clusters[r.username] in hit]
    emails, phones = {r.email for r in gone} - {None}, {r.phone for r in gone} - {None}
    want = {
        (r.response_id, r.pos, r.username, r.email)
        for r in rows
        if (clusters[r.username] not in hit if r.username is not None else r.email not in emails and r.phone not in phones)
    }
    left = erase_people(stored, asked, str(tmp_path / "new")).select("response_id", "pos", "username", "email")
    assert gone and sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, want))
