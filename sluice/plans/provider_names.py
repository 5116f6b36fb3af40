"""Misspelt email providers and the frequent provider each one probably stands for.

Names at most two edits apart have a common remainder after at most two deletions each. So
every name is filed under all its remainders, and only names filed together are compared.
Very long names would have too many; they are filed under their thirds, one of which two
edits leave whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.users import user_records
from sluice.tables import checkpoint_dir, read_table

MOST_EDITS = 2
#: How many times as many records the likely provider must have.
TIMES = 10
#: Characters from which on a name is filed under its thirds.
LONG = 40


def provider(email: Column) -> Column:
    """The text after the last at sign, without spaces around it, A to Z in lower case; null without one."""
    name = F.translate(F.trim(F.substring_index(email, "@", -1)), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(email.contains("@") & (name != ""), name)


def _shortened(name: Column) -> Column:
    """All texts that are one character shorter."""
    size = F.length(name)
    return F.when(size == 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    )


def filed_under(name: Column, as_written: bool) -> Column:
    """Hashes under which names within two edits of each other meet.

    A long name is filed under its own thirds if ``as_written``; the other side looks up what
    thirds of names of nearly its length would read in it, moved by up to two characters.
    """
    once = _shortened(name)
    rests = F.concat(F.array(name), once, F.flatten(F.transform(once, _shortened)))
    size, moves = F.length(name), F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))

    def thirds(length: Column, move: Column) -> Column:
        step = F.floor(length / 3).cast("int")
        return F.transform(
            F.sequence(F.lit(0), F.lit(2)), lambda k: F.concat_ws(":", length, k, F.substring(name, F.greatest(k * step + 1 + move, F.lit(1)), step))
        )

    if as_written:
        parts = thirds(size, F.lit(0))
    else:
        parts = F.flatten(F.flatten(F.transform(moves, lambda more: F.transform(moves, lambda move: thirds(size + more, move)))))
    empty = F.array().cast("array<string>")
    both = F.concat(F.when(size <= LONG + MOST_EDITS, rests).otherwise(empty), F.when(size >= LONG - MOST_EDITS, parts).otherwise(empty))
    return F.array_distinct(F.transform(both, lambda text: F.xxhash64(text)))


def provider_spellings(records: DataFrame, times: int = TIMES) -> DataFrame:
    """``provider, records, likely_provider, edits`` of every provider in ``email``.

    Of the providers at most two edits away with ``times`` as many records, the one with the
    fewest edits is likely, then the one with the most records, then the first by name.
    """
    checkpoint_dir(records.sparkSession)
    names = records.select(provider(F.col("email")).alias("provider")).where("provider is not null")
    counts = names.groupBy("provider").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    most = counts.agg(F.max("records")).first()[0] or 0
    rare = counts.where(F.col("records") * times <= most).select("*", F.explode(filed_under(F.col("provider"), False)).alias("key"))
    frequent = counts.where(F.col("records") >= times).select(
        F.col("provider").alias("likely"), F.col("records").alias("likely_records"), F.explode(filed_under(F.col("provider"), True)).alias("key")
    )
    edits = F.levenshtein("provider", "likely", MOST_EDITS)
    near = rare.join(frequent, "key").where(F.col("likely_records") >= F.col("records") * times).select("provider", "likely", "likely_records", edits.alias("edits"))
    best = near.where("edits > 0").groupBy("provider").agg(F.min(F.struct("edits", -F.col("likely_records"), "likely")).alias("b"))
    return counts.join(best, "provider", "left").select("provider", "records", F.col("b.likely").alias("likely_provider"), F.col("b.edits").alias("edits"))


def provider_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_spellings(user_records(read_table(spark, tables_dir, "user_responses")))
