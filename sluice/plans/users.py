"""User API responses: validation, landing, counts, profiles and identity clusters.

Bodies are parsed once per job inside the JVM; the landed user records feed every
report. Counts are hash aggregates with map-side combining, so skewed providers or
states are reduced before the shuffle. The profile table is maintained by an
idempotent merge on username.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.clock import stamp_now, to_wall_clock
from sluice.functions.text import email_provider
from sluice.operators.graph import connected_components
from sluice.operators.latest import latest_by, merge_latest
from sluice.sinks import write_csv, write_partitioned
from sluice.sources.responses import (
    UNUSABLE,
    classify_responses,
    decode_user_records,
    land_user_records,
    read_user_objects,
    with_outcome,
)
from sluice.tables import checkpoint_dir, read_table

RECORD_COLUMNS = (
    "response_id",
    "pos",
    "email",
    "gender",
    "username",
    "phone",
    "registered",
    "dob",
    "city",
    "state",
    "last",
)

PROFILE_COLUMNS = ("email", "gender", "city", "state", "last", "phone", "registered", "username", "dob")
PROFILE_VALUES = ("email", "gender", "city", "state", "last", "phone", "registered", "dob")
# A username's current record: latest fetch, then larger response id, then larger position.
PROFILE_ORDER = ("fetched_at", "response_id", "pos")


def land(responses: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Decode the usable responses once and write the records; write unusable responses,
    with their outcome, to a quarantine folder. Returns the landed records."""
    checkpoint_dir(responses.sparkSession)
    return land_classified(with_outcome(responses).checkpoint(), records_path, quarantine_path)


def land_classified(classified: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """``land`` for responses that went through ``with_outcome`` and were stored since."""
    records = decode_user_records(classified, keep=("response_id", "fetched_at"))
    records.write.mode("overwrite").parquet(records_path)
    bad = classified.where(F.col("outcome").isin(*UNUSABLE)).drop("_results", "n_records")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return classified.sparkSession.read.parquet(records_path)


def user_records(responses: DataFrame) -> DataFrame:
    """The landed user records, in the published column order."""
    return land_user_records(responses).select(*RECORD_COLUMNS)


def provider_counts(records: DataFrame) -> DataFrame:
    """User records per gender and email provider; repeats count; null forms a group."""
    return records.groupBy("gender", email_provider(F.col("email")).alias("email_provider")).agg(
        F.count(F.lit(1)).alias("count")
    )


def publish_provider_counts(counts: DataFrame, path: str) -> None:
    """One CSV file with a header row, replacing ``path``."""
    write_csv(counts, path, single_file=True)


def profile_export(records: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Flat profiles with ``current_time``: ``as_of`` (default: now) as Kuala
    Lumpur wall-clock time."""
    return records.select(*PROFILE_COLUMNS, stamp_now(as_of).alias("current_time"))


def publish_profiles(profiles: DataFrame, path: str) -> None:
    """Parquet partitioned by gender, then state; one file per folder; replaces ``path``."""
    write_partitioned(profiles, path, ["gender", "state"], one_file_per_partition=True)


def users_by_gender_state(records: DataFrame) -> DataFrame:
    return records.groupBy("gender", "state").agg(F.count(F.lit(1)).alias("records"))


def distinct_users_per_provider(records: DataFrame) -> DataFrame:
    return records.groupBy(email_provider(F.col("email")).alias("email_provider")).agg(
        F.countDistinct("username").alias("users"), F.count(F.lit(1)).alias("records")
    )


def approx_distinct_users_per_provider(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct usernames per provider (relative standard
    deviation ``rsd``); a fixed-size sketch per group instead of a set of names."""
    return records.groupBy(email_provider(F.col("email")).alias("email_provider")).agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("users_estimate")
    )


def latest_user_profiles(records: DataFrame) -> DataFrame:
    """One profile per username from its record in the latest response (ties: larger
    response id, then larger position). Expects ``fetched_at`` on the records."""
    named = records.where(F.col("username").isNotNull())
    latest = latest_by(named, ["username"], PROFILE_ORDER, PROFILE_VALUES)
    return latest.select("username", *PROFILE_VALUES, "response_id", "fetched_at")


def merge_profiles(current: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert newly landed records into a stored profile table.

    The stored table has the ``latest_user_profiles`` columns plus ``pos``, so that a
    later merge compares the full (fetched_at, response_id, pos) order of every record.
    Usernames absent from ``records`` keep their row; merging the same records again
    changes nothing.
    """
    named = records.where(F.col("username").isNotNull())
    updates = latest_by(named, ["username"], PROFILE_ORDER, PROFILE_VALUES)
    merged = updates if current is None else merge_latest(current, updates, ["username"], PROFILE_ORDER, PROFILE_VALUES)
    return merged.select("username", *PROFILE_VALUES, "response_id", "fetched_at", "pos")


def user_identity_clusters(records: DataFrame) -> DataFrame:
    """Usernames linked by a shared email or phone, grouped into connected components;
    ``cluster_id`` is the smallest username of the component."""
    named = records.where(F.col("username").isNotNull())
    nodes = named.select(F.col("username").alias("node"))
    edges = named.select(
        F.col("username").alias("node"),
        F.explode(
            F.array(
                F.concat(F.lit("email:"), F.col("email")),
                F.concat(F.lit("phone:"), F.col("phone")),
            )
        ).alias("key"),
    )
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("username"), F.col("component").alias("cluster_id"))


def response_outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("status", "outcome").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("n_records").cast("bigint").alias("records")
    )


def kl_wall_clock(responses: DataFrame) -> DataFrame:
    return responses.select("response_id", to_wall_clock(F.col("fetched_at")).alias("fetched_kl"))


def fetch_outcomes(targets: DataFrame, *fetched: DataFrame) -> DataFrame:
    """Per requested URL: how often it was fetched and when last."""
    arrivals = None
    for df in fetched:
        part = df.select("target_id", "fetched_at")
        arrivals = part if arrivals is None else arrivals.unionByName(part)
    per_target = arrivals.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    joined = targets.select("target_id", "source", "url").join(per_target, "target_id", "left")
    return joined.select(
        "target_id",
        "source",
        "url",
        F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
        "last_fetched_at",
    )


# ---------------------------------------------------------------------------------------
# Jobs: read the input tables from a folder, return the result.


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_responses")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_records(_responses(spark, tables_dir))


def classify_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_responses(_responses(spark, tables_dir))


def land_user_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir)


def read_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records with their nested name and location objects."""
    return read_user_objects(_responses(spark, tables_dir))


def provider_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_counts(_records(spark, tables_dir))


def profile_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_export(_records(spark, tables_dir))


def users_by_gender_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_by_gender_state(_records(spark, tables_dir))


def distinct_users_per_provider_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_users_per_provider(_records(spark, tables_dir))


def approx_distinct_users_per_provider_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_users_per_provider(_records(spark, tables_dir))


def latest_user_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = land_user_records(_responses(spark, tables_dir), keep=("response_id", "fetched_at"))
    return latest_user_profiles(records)


def user_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_identity_clusters(_records(spark, tables_dir))


def response_outcome_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_outcome_counts(classify_responses(_responses(spark, tables_dir)))


def kl_wall_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kl_wall_clock(_responses(spark, tables_dir))


def fetch_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = read_table(spark, tables_dir, "fetch_targets")
    pages = read_table(spark, tables_dir, "bank_pages")
    return fetch_outcomes(targets, pages, _responses(spark, tables_dir))


def run_user_exports(spark: SparkSession, tables_dir: str, out_dir: str, as_of=None) -> None:
    """Land the responses once, then publish the provider counts CSV and the
    partitioned profile export from the landed copy."""
    records = land(
        _responses(spark, tables_dir),
        os.path.join(out_dir, "user_records"),
        os.path.join(out_dir, "quarantine"),
    )
    publish_user_reports(records, out_dir, as_of)


def publish_user_reports(records: DataFrame, out_dir: str, as_of=None) -> None:
    publish_provider_counts(provider_counts(records), os.path.join(out_dir, "provider_counts"))
    publish_profiles(profile_export(records, as_of), os.path.join(out_dir, "profiles"))
