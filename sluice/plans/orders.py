"""Flight-order cleaning: raw export lines to sixteen typed columns, and the reports on them.

The whole cleaning is one narrow stage (scan, split, rules, filter) with no shuffle, so
it scales with the number of files and splits; the jobs only add a round-robin spread
when an input has fewer splits than the cluster has cores. Reports aggregate with
map-side partial aggregation; value profiles group raw values first and apply the rule
once per distinct value.

Functions named ``*_job`` take ``(spark, tables_dir)``, read the input tables from that
folder and return the result DataFrame; the others transform DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import date_text, normalize_time, parse_date_text, return_date_gate, to_int
from sluice.functions.rules import (
    acquisition_channel,
    fill_ticket_type,
    fill_ticket_type_by_dashes,
    promo_flag,
    ticket_class_code,
    ticket_type_code,
)
from sluice.functions.text import count_char, fold_digits, is_numeric, lower_text, null_tokens
from sluice.operators.aggregates import positional_profile, top_n, unpivot_sums, value_profile
from sluice.operators.columns import nan_to_null
from sluice.operators.row_index import with_row_index
from sluice.sinks import write_json_lines
from sluice.sources.delimited import (
    BLANK,
    DROPPED,
    KEPT,
    ORDER_LAYOUT,
    ORDER_WIDTH,
    PADDED,
    field_count,
    field_name,
    is_blank,
    line_verdicts,
    read_delimited,
    split_fields,
    verdict,
)
from sluice.sources.multiline import read_multiline
from sluice.tables import read_table

CLEAN_COLUMNS = (
    "line_id",
    "departure_date",
    "country_code",
    "lanaguage_code",
    "flight_code",
    "destination_route",
    "departure_loc_code",
    "origin_loc_code",
    "ticket_class",
    "no_pax",
    "ticket_type",
    "departure_time",
    "return_date",
    "has_promo",
    "country_name",
    "acquisition_type",
    "acquisition_source",
)

CODE_COLUMNS = (
    "country_code",
    "lanaguage_code",
    "flight_code",
    "destination_route",
    "departure_loc_code",
    "origin_loc_code",
)

_POS = {name: pos for pos, name in ORDER_LAYOUT.items()}


def _c(name: str) -> Column:
    return F.col(field_name(_POS[name]))


def routed(fields: DataFrame) -> DataFrame:
    """Rows of ``read_delimited`` that have a route.

    A plain filter would be pushed below the split and split every line a second time.
    """
    has_route = F.when(_c("destination_route").isNotNull(), F.array(F.lit(True)))
    return fields.select("*", F.explode(has_route).alias("_routed")).drop("_routed")


def clean_order_fields(
    fields: DataFrame,
    keep: tuple[str, ...] = ("line_id",),
    drop_ticket_types: tuple[str, ...] = (),
    keep_iso_return: bool = False,
    upper_codes: bool = False,
    with_raw: bool = False,
) -> DataFrame:
    """The cleaned columns from positional fields (the output of ``read_delimited``).

    Options: ``drop_ticket_types`` removes rows whose raw ticket type is one of these
    values before types are filled and coded; ``keep_iso_return`` reads return dates
    without the slash / Arabic-Indic gate; ``upper_codes`` upper-cases the code columns
    after the case-sensitive rules ran. ``with_raw`` keeps the positional fields too.
    """
    f = routed(fields)
    for value in drop_ticket_types:
        f = f.where(~_c("ticket_type").eqNullSafe(F.lit(value)))
    # Shared inputs of the date rules are projected once, ahead of the pattern chain.
    f = f.withColumns(
        {
            "_dep_text": date_text(_c("departure_date")),
            "_ret_text": date_text(_c("return_date")),
        }
    )
    ret = parse_date_text(F.col("_ret_text"))
    if not keep_iso_return:
        ret = F.when(return_date_gate(_c("return_date")), ret)
    cleaned = {
        "departure_date": parse_date_text(F.col("_dep_text")),
        "country_code": _c("country_code"),
        "lanaguage_code": _c("lanaguage_code"),
        "flight_code": _c("flight_code"),
        "destination_route": _c("destination_route"),
        "departure_loc_code": _c("departure_loc_code"),
        "origin_loc_code": _c("origin_loc_code"),
        "ticket_class": ticket_class_code(_c("ticket_class")),
        "no_pax": to_int(_c("no_pax")),
        "ticket_type": ticket_type_code(fill_ticket_type(_c("ticket_type"), _c("destination_route"))),
        "departure_time": normalize_time(_c("departure_time")),
        "return_date": ret,
        "has_promo": promo_flag(_c("has_promo")),
        "country_name": lower_text(_c("country_name")),
        "acquisition_type": acquisition_channel(_c("acquisition_type")),
        "acquisition_source": _c("acquisition_source"),
    }
    if upper_codes:
        for name in CODE_COLUMNS:
            cleaned[name] = F.upper(cleaned[name])
    raw = [field_name(i) for i in range(ORDER_WIDTH)] if with_raw else []
    return f.select(*keep, *[v.alias(k) for k, v in cleaned.items()], *raw)


def clean_orders(lines: DataFrame, **options) -> DataFrame:
    """Raw export lines (``line_id``, ``line``) to the cleaned order table."""
    keep = options.pop("keep", ("line_id",))
    return clean_order_fields(read_delimited(lines, keep=keep), keep=keep, **options)


def publish_clean_orders(cleaned: DataFrame, path: str) -> None:
    """Write cleaned orders as JSON Lines with null fields written out, replacing ``path``.

    NaN, which stands for a missing number, is written as null too.
    """
    write_json_lines(nan_to_null(cleaned), path)


# Positions of the fields that repeat a booking's departure date, most trusted first.
DEPARTURE_DATE_FIELDS = (0, 6, 20)


def recover_departure_dates(lines: DataFrame) -> DataFrame:
    """Departure date per booking from the first field that gives one, with that field's
    position, and whether two of the fields give different dates."""
    fields = routed(read_delimited(lines))
    texts = fields.select("line_id", *[date_text(F.col(field_name(i))).alias(f"_t{i}") for i in DEPARTURE_DATE_FIELDS])
    dates = texts.select("line_id", *[parse_date_text(F.col(f"_t{i}")).alias(f"_d{i}") for i in DEPARTURE_DATE_FIELDS])
    found = [F.col(f"_d{i}") for i in DEPARTURE_DATE_FIELDS]
    # greatest and least skip nulls, so they differ only where two known dates do.
    return dates.select(
        "line_id",
        F.coalesce(*found).alias("departure_date"),
        F.coalesce(*[F.when(d.isNotNull(), i) for d, i in zip(found, DEPARTURE_DATE_FIELDS)]).alias("source_field"),
        F.coalesce(F.greatest(*found) != F.least(*found), F.lit(False)).alias("conflict"),
    )


def publish_departure_dates(recovered: DataFrame, path: str) -> None:
    """Write recovered dates as Parquet, replacing ``path``; bookings whose dates disagree
    are set aside in the folder ``conflict=true``."""
    recovered.write.mode("overwrite").partitionBy("conflict").parquet(path)


# ---------------------------------------------------------------------------------------
# Per-field value profiles: one row per distinct raw value with its cleaned value.


def _profile(lines: DataFrame, field: str, rules: dict[str, Callable[[Column], Column]]) -> DataFrame:
    fields = read_delimited(lines)
    return value_profile(fields.select(_c(field).alias("_raw")), "_raw", rules).withColumnRenamed("_raw", "raw")


def departure_dates(lines: DataFrame) -> DataFrame:
    return _profile(lines, "departure_date", {"value": lambda c: parse_date_text(date_text(c))})


def return_dates(lines: DataFrame) -> DataFrame:
    return _profile(
        lines, "return_date", {"value": lambda c: F.when(return_date_gate(c), parse_date_text(date_text(c)))}
    )


def departure_times(lines: DataFrame) -> DataFrame:
    return _profile(lines, "departure_time", {"value": normalize_time})


def passenger_counts(lines: DataFrame) -> DataFrame:
    return _profile(lines, "no_pax", {"value": to_int})


def ticket_class_codes(lines: DataFrame) -> DataFrame:
    return _profile(lines, "ticket_class", {"code": ticket_class_code})


def promo_flags(lines: DataFrame) -> DataFrame:
    return _profile(lines, "has_promo", {"flag": promo_flag})


def acquisition_channels(lines: DataFrame) -> DataFrame:
    return _profile(lines, "acquisition_type", {"channel": acquisition_channel})


def country_names(lines: DataFrame) -> DataFrame:
    return _profile(lines, "country_name", {"value": lower_text})


def route_dash_counts(lines: DataFrame) -> DataFrame:
    return _profile(lines, "destination_route", {"dashes": lambda c: count_char(c, "-")}).withColumnRenamed(
        "raw", "route"
    )


def ticket_type_codes(lines: DataFrame) -> DataFrame:
    """One row per (raw type, route dash count) over routed rows, with the type code."""
    fields = routed(read_delimited(lines))
    pairs = fields.select(
        _c("ticket_type").alias("raw"), count_char(_c("destination_route"), "-").alias("dashes")
    )
    counts = pairs.groupBy("raw", "dashes").agg(F.count(F.lit(1)).alias("lines"))
    code = ticket_type_code(fill_ticket_type_by_dashes(F.col("raw"), F.col("dashes")))
    return counts.select("raw", "dashes", code.alias("code"), "lines")


def fold_digit_fields(lines: DataFrame) -> DataFrame:
    """Folded text of the date and time fields, per position and distinct raw value."""
    positions = [_POS["departure_date"], _POS["departure_time"], _POS["return_date"]]
    return positional_profile(read_delimited(lines), positions, {"folded": fold_digits}, field_name)


def numeric_values(lines: DataFrame) -> DataFrame:
    """Whether passenger and acquisition values are made only of Unicode numerals."""
    positions = [_POS["no_pax"], _POS["acquisition_type"]]
    return positional_profile(read_delimited(lines), positions, {"is_numeric": is_numeric}, field_name)


# ---------------------------------------------------------------------------------------
# Line-level validation.


def skip_bad_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``n_fields`` and the verdict (kept, padded, dropped, blank)."""
    return line_verdicts(lines)


def null_token_counts(lines: DataFrame) -> DataFrame:
    """Missing and present values per field position of the usable lines, in one pass."""
    fields = read_delimited(lines)
    sums = []
    for i in range(ORDER_WIDTH):
        missing = F.col(field_name(i)).isNull().cast("long")
        sums += [F.sum(missing).alias(f"m{i}"), F.sum(1 - missing).alias(f"p{i}")]
    agg = fields.agg(*sums)
    groups = {str(i): {"missing": f"m{i}", "present": f"p{i}"} for i in range(ORDER_WIDTH)}
    out = unpivot_sums(agg, groups, "position")
    return out.select(
        F.col("position").cast("int").alias("position"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
    )


def order_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per export file: lines by verdict, and the rows that reach the cleaned output."""
    line = F.col("line")
    v = verdict(line, field_count(line))
    route = null_tokens(F.get(split_fields(line), _POS["destination_route"]))
    tagged = lines.select("source_file", v.alias("v"), route.isNotNull().alias("has_route"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("v") == BLANK).alias("blank"),
        count_if(F.col("v") == DROPPED).alias("dropped"),
        count_if(F.col("v") == PADDED).alias("padded"),
        count_if(F.col("v") == KEPT).alias("kept"),
        count_if(F.col("v").isin(KEPT, PADDED) & F.col("has_route")).alias("routed"),
    )


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Line texts exported more than once, with their copy count and first line id."""
    texts = lines.where(~is_blank(F.col("line")))
    groups = texts.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
    return groups.where(F.col("copies") >= 2)


# ---------------------------------------------------------------------------------------
# Reports over the cleaned orders.


def _sum_or_null(c: str) -> Column:
    return F.sum(c).cast("bigint")


def orders_by_route(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("destination_route").agg(
        F.count(F.lit(1)).alias("bookings"), _sum_or_null("no_pax").alias("passengers")
    )


def passengers_by_country_month(cleaned: DataFrame) -> DataFrame:
    month = F.substring("departure_date", 1, 7)
    return cleaned.groupBy("country_name", month.alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), _sum_or_null("no_pax").alias("passengers")
    )


def ticket_mix(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("ticket_class", "ticket_type").agg(F.count(F.lit(1)).alias("bookings"))


def promo_rate_by_channel(cleaned: DataFrame) -> DataFrame:
    agg = cleaned.groupBy("acquisition_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.when(F.col("has_promo") == 1, 1).otherwise(0)).cast("bigint").alias("promo_bookings"),
        F.count("has_promo").alias("_flagged"),
    )
    rate = F.when(F.col("_flagged") > 0, F.col("promo_bookings") / F.col("_flagged"))
    return agg.select("acquisition_type", "bookings", "promo_bookings", rate.cast("double").alias("promo_rate"))


def top_routes(cleaned: DataFrame, n: int = 20) -> DataFrame:
    return top_n(cleaned, "destination_route", n, "bookings")


def top_flight_codes(cleaned: DataFrame, n: int = 10) -> DataFrame:
    return top_n(cleaned.where(F.col("flight_code").isNotNull()), "flight_code", n, "bookings")


# The two reports below count with null-skipping aggregates and drop empty groups
# afterwards, rather than filtering rows on a cleaned column: a filter on a cleaned
# column would be pushed below the cleaning projection and run the rule twice.


def departure_hour_counts(cleaned: DataFrame) -> DataFrame:
    hour = F.substring("departure_time", 1, 2).cast("int")
    counts = cleaned.groupBy(hour.alias("hour")).agg(F.count("departure_time").alias("bookings"))
    return counts.where(F.col("bookings") > 0)


def stay_lengths(cleaned: DataFrame) -> DataFrame:
    days = F.datediff(F.to_date("return_date"), F.to_date("departure_date"))
    agg = (
        cleaned.select("ticket_type", days.alias("days"))
        .groupBy("ticket_type")
        .agg(
            F.count("days").alias("trips"),
            F.min("days").cast("int").alias("min_days"),
            F.max("days").cast("int").alias("max_days"),
            F.avg("days").cast("double").alias("avg_days"),
        )
    )
    return agg.where(F.col("trips") > 0)


def order_volume_by_departure_month(cleaned: DataFrame) -> DataFrame:
    """Bookings, passengers and distinct flight codes per departure month (yyyy-MM) and
    ticket type code; a null month or type forms its own group."""
    month = F.substring("departure_date", 1, 7)
    return cleaned.groupBy(month.alias("month"), "ticket_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        _sum_or_null("no_pax").alias("passengers"),
        F.countDistinct("flight_code").alias("flight_codes"),
    )


def airport_pair_counts(cleaned: DataFrame) -> DataFrame:
    """Bookings per (departure airport, arrival airport) as written, with the return
    tickets among them and their share of the bookings whose type is known."""
    agg = cleaned.groupBy("departure_loc_code", "origin_loc_code").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.when(F.col("ticket_type") == 3, 1).otherwise(0)).cast("bigint").alias("return_bookings"),
        F.count("ticket_type").alias("_typed"),
    )
    share = F.when(F.col("_typed") > 0, F.col("return_bookings") / F.col("_typed")).cast("double")
    return agg.select("departure_loc_code", "origin_loc_code", "bookings", "return_bookings", share.alias("return_share"))


def leg_traffic(cleaned: DataFrame) -> DataFrame:
    """Bookings and passengers per flight leg, each two neighbouring stops of a route.

    Bookings are summed per route first, so only distinct routes are split into legs.
    """
    stops = F.filter(F.split("destination_route", "-"), lambda stop: stop != "")
    routes = orders_by_route(cleaned).select(stops.alias("_stops"), "bookings", "passengers")
    legs = F.transform(
        F.slice("_stops", F.lit(2), F.size("_stops")),
        lambda stop, i: F.struct(F.get("_stops", i).alias("from_stop"), stop.alias("to_stop")),
    )
    flown = routes.select(F.inline(legs), "bookings", "passengers")
    return flown.groupBy("from_stop", "to_stop").agg(
        F.sum("bookings").alias("bookings"), _sum_or_null("passengers").alias("passengers")
    )


# Cleaned column and the positional field it is computed from.
RULE_COLUMNS = {
    "departure_date": 0,
    "ticket_class": 14,
    "no_pax": 16,
    "ticket_type": 18,
    "departure_time": 21,
    "return_date": 23,
    "has_promo": 25,
    "country_name": 26,
    "acquisition_type": 27,
}


def cleaning_quality_report(lines: DataFrame) -> DataFrame:
    """Per rule-cleaned column: raw values present, those the rule nulled, raw missing."""
    both = clean_order_fields(read_delimited(lines), with_raw=True)
    sums = []
    for name, pos in RULE_COLUMNS.items():
        raw_present = F.col(field_name(pos)).isNotNull()
        sums += [
            F.sum(raw_present.cast("long")).alias(f"{name}__present"),
            F.sum((raw_present & F.col(name).isNull()).cast("long")).alias(f"{name}__nulled"),
            F.sum((~raw_present).cast("long")).alias(f"{name}__missing"),
        ]
    agg = both.agg(*sums)
    groups = {
        name: {"raw_present": f"{name}__present", "cleaned_null": f"{name}__nulled", "raw_missing": f"{name}__missing"}
        for name in RULE_COLUMNS
    }
    out = unpivot_sums(agg, groups, "column_name")
    return out.select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("raw_present", "cleaned_null", "raw_missing")],
    )


def order_row_index(cleaned: DataFrame) -> DataFrame:
    """Gapless 0-based position of every cleaned order in (departure date, flight code,
    line id) order, nulls last, text in binary order."""
    keys = cleaned.select("line_id", "departure_date", "flight_code")
    order = [
        F.col("departure_date").asc_nulls_last(),
        F.col("flight_code").asc_nulls_last(),
        F.col("line_id").asc(),
    ]
    return with_row_index(keys, order).select("line_id", "row_idx")


def approx_pax_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country code: exact count and approximate median and 90th percentile of
    passengers (rank error at most ``1/accuracy`` of the group)."""
    rows = cleaned.where(F.col("no_pax").isNotNull())
    agg = rows.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("no_pax", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("country_code", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_top_flight_codes(
    cleaned: DataFrame, share: float = 0.01, max_items_tracked: int = 16384, k: int = 1000
) -> DataFrame:
    """Flight codes holding at least ``share`` of all cleaned rows, with estimated counts.

    One aggregate pass carries the row count and a mergeable frequent-items sketch with
    a fixed number of tracked items, so memory is bounded whatever the data size. The
    sketch's count error is far below ``share / 2`` of the rows; codes are reported
    from three quarters of ``share`` up, which includes every code at ``share`` and
    excludes every code under half of it.
    """
    if k * share < 1:
        raise ValueError("k must be at least 1 / share")
    # The sketch counts a null code as one item; it is dropped after the single pass.
    sketch = F.call_function("approx_top_k", F.col("flight_code"), F.lit(k), F.lit(max_items_tracked))
    agg = cleaned.agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_top"))
    items = agg.select("_n", F.inline("_top"))
    return items.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(0.75 * share) * F.col("_n"))).select(
        F.col("item").alias("flight_code"), F.col("count").cast("bigint").alias("bookings_estimate")
    )


# ---------------------------------------------------------------------------------------
# Jobs: read the input table from a folder, return the result.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def _cleaned(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return clean_orders(_lines(spark, tables_dir).select("line_id", "line"), **options)


def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir)


def clean_orders_drop_bad_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir, drop_ticket_types=("6ab",))


def clean_orders_keep_iso_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir, keep_iso_return=True)


def clean_orders_upper_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir, upper_codes=True)


def read_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_delimited(_lines(spark, tables_dir).select("line_id", "line"))


def multiline_order_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_multiline(read_table(spark, tables_dir, "order_lines"))


def skip_bad_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skip_bad_lines(_lines(spark, tables_dir).select("line_id", "line"))


def null_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_token_counts(_lines(spark, tables_dir).select("line_id", "line"))


def order_lines_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines_per_file(_lines(spark, tables_dir))


def duplicate_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_order_lines(_lines(spark, tables_dir).select("line_id", "line"))


def _profile_job(fn: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_lines(spark, tables_dir).select("line_id", "line"))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


departure_dates_job = _profile_job(departure_dates)
return_dates_job = _profile_job(return_dates)
departure_times_job = _profile_job(departure_times)
passenger_counts_job = _profile_job(passenger_counts)
ticket_class_codes_job = _profile_job(ticket_class_codes)
ticket_type_codes_job = _profile_job(ticket_type_codes)
promo_flags_job = _profile_job(promo_flags)
acquisition_channels_job = _profile_job(acquisition_channels)
country_names_job = _profile_job(country_names)
route_dash_counts_job = _profile_job(route_dash_counts)
fold_digits_job = _profile_job(fold_digit_fields)
numeric_values_job = _profile_job(numeric_values)
cleaning_quality_report_job = _profile_job(cleaning_quality_report)
recover_departure_dates_job = _profile_job(recover_departure_dates)


def _report_job(fn: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_cleaned(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


orders_by_route_job = _report_job(orders_by_route)
passengers_by_country_month_job = _report_job(passengers_by_country_month)
ticket_mix_job = _report_job(ticket_mix)
promo_rate_by_channel_job = _report_job(promo_rate_by_channel)
top_routes_job = _report_job(top_routes)
top_flight_codes_job = _report_job(top_flight_codes)
departure_hour_counts_job = _report_job(departure_hour_counts)
stay_lengths_job = _report_job(stay_lengths)
order_row_index_job = _report_job(order_row_index)
approx_pax_quantiles_job = _report_job(approx_pax_quantiles)
approx_top_flight_codes_job = _report_job(approx_top_flight_codes)
order_volume_by_departure_month_job = _report_job(order_volume_by_departure_month)
airport_pair_counts_job = _report_job(airport_pair_counts)


def leg_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per leg, whatever the case in which routes were written."""
    return leg_traffic(_cleaned(spark, tables_dir, upper_codes=True))


# ---------------------------------------------------------------------------------------
# Caller-supplied logic over the order fields.


def title_case(value: str) -> str:
    """An example caller function: trimmed, title-cased country name."""
    return value.strip().title()


def map_country_names(lines: DataFrame, fn: Callable[[str], str] = title_case) -> DataFrame:
    """Per usable line: the raw country name and ``fn`` applied to it (a pandas UDF)."""
    from sluice.functions.udf import map_values

    fields = read_delimited(lines)
    raw = _c("country_name")
    return fields.select("line_id", raw.alias("raw"), map_values(raw, fn).alias("mapped"))


def source_channel_rules(c: Column) -> list[tuple[Column, str]]:
    """An example caller rule list for the acquisition source field, first match wins."""
    lowered = F.lower(c)
    return [
        (lowered.contains("google") | lowered.contains("bing") | lowered.contains("search"), "search"),
        (lowered.contains("newsletter") | lowered.contains("mail"), "email"),
        (lowered.contains("ref"), "referral"),
        (lowered.contains("social") | lowered.contains("facebook"), "social"),
        (c == "(direct)", "direct"),
    ]


def classify_sources(lines: DataFrame, rules=source_channel_rules, default: str = "other") -> DataFrame:
    """Code the acquisition source by caller rules: one row per distinct raw value."""
    from sluice.functions.rules import classify

    return _profile(lines, "acquisition_source", {"code": lambda c: classify(rules(c), default)})


map_values_job = _profile_job(map_country_names)
classify_rules_job = _profile_job(classify_sources)
