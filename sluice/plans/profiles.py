"""User profiles over time and per person, and the stored profile table."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sluice.plans.users import PROFILE_ORDER, PROFILE_VALUES, merge_profiles, user_identity_clusters
from sluice.sources.responses import land_user_records
from sluice.tables import checkpoint_dir, read_table


def _changes(records: DataFrame, by: WindowSpec) -> DataFrame:
    """Records whose profile differs from the one before them; the first always counts."""
    profile = F.struct(*PROFILE_VALUES)
    marked = records.withColumn("_same", F.lag(profile).over(by).eqNullSafe(profile))
    return marked.where(~F.col("_same")).drop("_same")


def user_profile_history(records: DataFrame) -> DataFrame:
    """Every version of each username's profile with the time it was valid.

    A version starts where a field differs from the record before. Of records fetched at
    one instant only the last in (response id, position) order counts. Repeats are removed
    within each day first, so a username that very many records carry is sorted in many
    tasks and only its changes and one record a day meet in one.
    """
    named = records.where(F.col("username").isNotNull()).select("username", *PROFILE_VALUES, *PROFILE_ORDER)
    daily = Window.partitionBy("username", "_day").orderBy(*PROFILE_ORDER)
    settled = (
        named.withColumn("_day", F.date_trunc("day", "fetched_at"))
        .withColumn("_next", F.lead("fetched_at").over(daily))
        .where(~F.col("_next").eqNullSafe(F.col("fetched_at")))
    )
    in_time = Window.partitionBy("username").orderBy("fetched_at")
    versions = _changes(_changes(settled, daily), in_time)
    return versions.select(
        "username",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *PROFILE_VALUES,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
    )


def publish_profile_history(history: DataFrame, path: str) -> None:
    """Store the history as a Parquet table, replacing ``path``."""
    history.write.mode("overwrite").parquet(path)


def person_profiles(records: DataFrame) -> DataFrame:
    """One profile per person, a cluster of usernames that share an email or a phone.

    Each field takes its newest known value, so a null never hides an older value.
    """
    checkpoint_dir(records.sparkSession)
    named = records.where(F.col("username").isNotNull()).select("username", *PROFILE_VALUES, *PROFILE_ORDER).checkpoint()
    clusters = user_identity_clusters(named)

    def newest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*PROFILE_ORDER))).alias(name)

    return named.join(clusters, "username").groupBy("cluster_id").agg(
        F.sort_array(F.collect_set("username")).alias("usernames"),
        *[newest(name) for name in PROFILE_VALUES],
        F.count(F.lit(1)).alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def stored_profiles(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version of the profile table; 0 and None before the first."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return 0, None
        raise
    newest = table.agg(F.max("version")).first()[0]
    return (newest, table.where(F.col("version") == newest).drop("version")) if newest else (0, None)


def store_profiles(records: DataFrame, path: str) -> DataFrame:
    """Merge newly landed records into the profile table at ``path`` and return the table.

    A merge writes a new version beside the old ones, so readers and stopped runs never
    see half a table. Records that change no profile leave the table as it is.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)
    version, current = stored_profiles(spark, path)
    merged = merge_profiles(current, records).checkpoint()
    if current is None or not merged.exceptAll(current.select(*merged.columns)).isEmpty():
        merged.write.mode("overwrite").parquet(os.path.join(path, f"version={version + 1}"))
    return merged


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_user_records(read_table(spark, tables_dir, "user_responses"), keep=("response_id", "fetched_at"))


def user_profile_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every profile in the user responses."""
    return user_profile_history(_records(spark, tables_dir))


def person_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged profile per person in the user responses."""
    return person_profiles(_records(spark, tables_dir))


def run_user_profiles(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Merge the user responses into the stored profile table and store the history."""
    checkpoint_dir(spark)
    records = _records(spark, tables_dir).checkpoint()
    store_profiles(records, os.path.join(out_dir, "profile_table"))
    publish_profile_history(user_profile_history(records), os.path.join(out_dir, "profile_history"))
