"""Erase people from everything that is stored about users.

A request names usernames and covers the whole person: all usernames linked to them by an
email address or a phone number, and records without a username that show one of these.
The erased responses, the records, the profile table with its history and the published
reports are written to a new folder. Once its readers use that, its owner deletes the old one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.plans.profiles import publish_profile_history, store_profiles, user_profile_history
from sluice.plans.users import land, publish_user_reports, user_identity_clusters
from sluice.sources.responses import UNUSABLE, land_user_records, parsed_results, with_outcome
from sluice.tables import checkpoint_dir


def _contacts(records: DataFrame) -> DataFrame:
    """``response_id, pos, contact`` for every email address and phone number."""
    contacts = F.array(F.concat(F.lit("email:"), F.col("email")), F.concat(F.lit("phone:"), F.col("phone")))
    return records.select("response_id", "pos", F.explode(contacts).alias("contact")).where("contact is not null")


def records_of_people(records: DataFrame, usernames: DataFrame) -> DataFrame:
    """The rows of ``records`` that belong to the people behind ``usernames`` (one column, ``username``)."""
    clusters = user_identity_clusters(records).checkpoint()
    asked = clusters.join(usernames, "username", "left_semi").select("cluster_id").distinct()
    people = clusters.join(asked, "cluster_id", "left_semi").select("username")
    named = records.join(people, "username", "left_semi").select(*records.columns).checkpoint()
    shown = _contacts(named).select("contact").distinct()
    nameless = records.where("username is null")
    theirs = _contacts(nameless).join(shown, "contact", "left_semi").select("response_id", "pos").distinct()
    return named.union(nameless.join(theirs, ["response_id", "pos"], "left_semi").select(*records.columns))


def _without_users(body: Column, positions: Column) -> Column:
    """``body`` with null in place of the results at ``positions``, so that the others keep theirs."""
    left = F.transform(parsed_results(body), lambda e, i: F.when(~F.array_contains(positions, i), e))
    info = F.from_json(body, "info variant")["info"]
    return F.to_json(F.struct(left.alias("results"), info.alias("info")), {"ignoreNullFields": "false"})


def erase_from_responses(responses: DataFrame, erased: DataFrame) -> DataFrame:
    """``responses`` without the user records ``erased``; ``response_id`` must be distinct.

    A response that held one keeps its other results and ``info``. Bodies that can't be
    decoded, such as cut ones, become null if one of their quoted strings is an erased
    username, email address or phone number.
    """
    positions = erased.groupBy(F.col("response_id").alias("_id")).agg(F.collect_set("pos").alias("_gone"))
    names = erased.select(F.explode(F.array("username", "email", "phone")).alias("_text")).where("_text != ''").distinct()
    unusable = with_outcome(responses.select("response_id", "body")).where(F.col("outcome").isin(*UNUSABLE))
    quoted = unusable.select("response_id", F.explode(F.regexp_extract_all("body", F.lit(r'"([^"\\]+)"'), F.lit(1))).alias("_text"))
    unread = quoted.join(names, "_text", "left_semi").select(F.col("response_id").alias("_id"), F.lit(None).cast("array<int>").alias("_gone")).distinct()
    marked = responses.join(positions.union(unread), F.col("response_id") == F.col("_id"), "left")
    body = F.when(F.col("_id").isNull(), F.col("body")).when(F.col("_gone").isNotNull(), _without_users(F.col("body"), F.col("_gone")))
    return marked.withColumn("body", body).select(*responses.columns)


def erase_people(responses: DataFrame, usernames: DataFrame, out_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Write all that is stored about users anew below ``out_dir``, without the people behind ``usernames``.

    Returns the user records that stay, at the positions they had. A username without
    records erases nothing.
    """
    spark = responses.sparkSession
    checkpoint_dir(spark)
    records = land_user_records(responses, keep=("response_id", "fetched_at")).checkpoint()
    path = os.path.join(out_dir, "user_responses")
    erase_from_responses(responses, records_of_people(records, usernames).checkpoint()).write.parquet(path)
    left = land(spark.read.parquet(path), os.path.join(out_dir, "user_records"), os.path.join(out_dir, "quarantine"))
    store_profiles(left, os.path.join(out_dir, "profile_table"))
    publish_profile_history(user_profile_history(left), os.path.join(out_dir, "profile_history"))
    publish_user_reports(left, out_dir, as_of)
    return left
