"""DuckDB SQL that states the results of the order queries independently of Spark.

Each constant reads the ``order_lines`` table (a view of that name) and computes one
published result; the test suite runs it in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from sluice.functions.text import ARABIC_INDIC_DIGITS, ASCII_DIGITS, NULL_TOKENS, PERSIAN_DIGITS

WIDTH = 29


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in NULL_TOKENS)
_FOLD_FROM = _q(ARABIC_INDIC_DIGITS + PERSIAN_DIGITS)
_FOLD_TO = _q(ASCII_DIGITS * 2)
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def null_marker(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def folded(x: str) -> str:
    return f"translate({x}, {_FOLD_FROM}, {_FOLD_TO})"


def date_rule(x: str) -> str:
    d = f"split_part(trim({folded(x)}, ' '), ' ', 1)"
    month_name = "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    # (shape, year, month, day); each part is built from the shape's capture groups.
    shapes = [
        (r"(\d{4})-(\d{1,2})-(\d{1,2})", lambda g: g(1), lambda g: g(2), lambda g: g(3)),
        (r"(\d{4})(\d{2})(\d{2})", lambda g: g(1), lambda g: g(2), lambda g: g(3)),
        (r"(\d{4})/(\d{1,2})/(\d{1,2})", lambda g: g(1), lambda g: g(2), lambda g: g(3)),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: g(3), lambda g: g(1), lambda g: g(2)),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: g(3), lambda g: g(2), lambda g: g(1)),
        (r"(\d{1,2})/(\d{1,2})/(\d{2})", lambda g: f"'20' || {g(3)}", lambda g: g(1), lambda g: g(2)),
        (r"(\d{1,2})/(\d{1,2})/(\d{2})", lambda g: f"'20' || {g(3)}", lambda g: g(2), lambda g: g(1)),
        (
            r"(\d{1,2})" + month_name + r"(\d{2})",
            lambda g: f"'20' || {g(3)}",
            lambda g: f"list_position({_MONTHS}, {g(2)})::VARCHAR",
            lambda g: g(1),
        ),
    ]
    parts = []
    for pattern, year, month, day in shapes:
        def g(i: int, p: str = pattern) -> str:
            return f"regexp_extract({d}, '^{p}$', {i})"

        text = f"{year(g)} || '-' || {month(g)} || '-' || {day(g)}"
        parts.append(f"CASE WHEN regexp_full_match({d}, '{pattern}') THEN TRY_CAST({text} AS DATE) END")
    return f"strftime(COALESCE({', '.join(parts)}), '%Y-%m-%d')"


def time_rule(x: str) -> str:
    t = folded(x)
    p = r"(\d{1,2}):(\d{1,2}):(\d{1,2})"

    def part(i: int) -> str:
        return f"CAST(regexp_extract({t}, '^{p}$', {i}) AS INTEGER)"

    return (
        f"CASE WHEN regexp_full_match({t}, '{p}') AND {part(1)} <= 23 AND {part(2)} <= 59 AND {part(3)} <= 59 "
        f"THEN printf('%02d:%02d:%02d', {part(1)}, {part(2)}, {part(3)}) END"
    )


def int_rule(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '-?\\d+') THEN TRY_CAST({t} AS INTEGER) END"


def class_rule(x: str) -> str:
    return (
        f"CASE WHEN left({x}, 1) = 'F' THEN 1 WHEN left({x}, 1) = 'J' THEN 2 WHEN left({x}, 1) = 'W' THEN 3 "
        f"WHEN left({x}, 1) = 'Y' THEN 4 WHEN contains(lower({x}), 'first') THEN 1 "
        f"WHEN contains(lower({x}), 'business') THEN 2 WHEN contains(lower({x}), 'economy') THEN 4 END"
    )


def dashes(x: str) -> str:
    return f"(length({x}) - length(replace({x}, '-', '')))"


def type_rule(raw: str, dash_count: str) -> str:
    filled = (
        f"coalesce({raw}, CASE WHEN {dash_count} = 1 THEN 'one way' WHEN {dash_count} = 2 THEN 'return' "
        f"WHEN {dash_count} >= 3 THEN 'multicity' END)"
    )
    return (
        f"CASE WHEN contains(lower({filled}), 'multi') THEN 1 WHEN contains(lower({filled}), 'one') THEN 2 "
        f"WHEN contains(lower({filled}), 'return') THEN 3 END"
    )


def promo_rule(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN regexp_full_match({x}, '[A-Z0-9]*') OR contains({x}, 'special') "
        f"OR contains({x}, 'skywards') THEN 1 ELSE 0 END"
    )


def channel_rule(x: str) -> str:
    return (
        f"CASE WHEN contains({x}, 'none') OR contains({x}, 'not') THEN NULL "
        f"WHEN contains(lower({x}), 'mail') THEN 'email' WHEN contains(lower({x}), 'social') THEN 'social_media' "
        f"WHEN regexp_full_match({x}, '\\pN+') THEN NULL ELSE lower({x}) END"
    )


def gate(x: str) -> str:
    return f"(contains({x}, '/') OR contains({x}, '٠'))"


_FIELDS = ",\n    ".join(f"{null_marker(f'f[{i + 1}]')} AS c{i}" for i in range(WIDTH))

# Line splitting, verdicts and positional fields of the order export.
DELIMITED_CTE = f"""
split AS (
  SELECT line_id, source_file, line,
    list_transform(
      regexp_extract_all(chr(9) || line, '\\t("(?:[^"]|"")*"|[^\\t]*)', 1),
      lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END
    ) AS f
  FROM order_lines
),
verdicts AS (
  SELECT line_id, source_file, line, f, len(f)::INTEGER AS n_fields,
    CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN len(f) > {WIDTH} THEN 'dropped'
         WHEN len(f) < {WIDTH} THEN 'padded' ELSE 'kept' END AS verdict
  FROM split
),
rd AS (
  SELECT line_id, source_file,
    {_FIELDS}
  FROM verdicts WHERE verdict IN ('kept', 'padded')
)"""


def clean_cte(drop_6ab: bool = False, keep_iso_return: bool = False, upper: bool = False) -> str:
    def code(c: str) -> str:
        return f"upper({c})" if upper else c

    ret = date_rule("c23") if keep_iso_return else f"CASE WHEN {gate('c23')} THEN {date_rule('c23')} END"
    where = "c8 IS NOT NULL" + (" AND (c18 IS NULL OR c18 <> '6ab')" if drop_6ab else "")
    return f"""
clean AS (
  SELECT line_id,
    {date_rule('c0')} AS departure_date,
    {code('c1')} AS country_code,
    {code('c3')} AS lanaguage_code,
    {code('c5')} AS flight_code,
    {code('c8')} AS destination_route,
    {code('c10')} AS departure_loc_code,
    {code('c12')} AS origin_loc_code,
    {class_rule('c14')} AS ticket_class,
    {int_rule('c16')} AS no_pax,
    {type_rule('c18', dashes('c8'))} AS ticket_type,
    {time_rule('c21')} AS departure_time,
    {ret} AS return_date,
    {promo_rule('c25')} AS has_promo,
    lower(c26) AS country_name,
    {channel_rule('c27')} AS acquisition_type,
    c28 AS acquisition_source
  FROM rd WHERE {where}
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = _with(DELIMITED_CTE, clean_cte())

CLEAN_ORDERS_SQL = _BASE + "\nSELECT * FROM clean"
CLEAN_ORDERS_DROP_BAD_TYPES_SQL = _with(DELIMITED_CTE, clean_cte(drop_6ab=True)) + "\nSELECT * FROM clean"
CLEAN_ORDERS_KEEP_ISO_RETURN_SQL = _with(DELIMITED_CTE, clean_cte(keep_iso_return=True)) + "\nSELECT * FROM clean"
CLEAN_ORDERS_UPPER_CODES_SQL = _with(DELIMITED_CTE, clean_cte(upper=True)) + "\nSELECT * FROM clean"

READ_DELIMITED_SQL = _with(DELIMITED_CTE) + "\nSELECT line_id, " + ", ".join(f"c{i}" for i in range(WIDTH)) + " FROM rd"

SKIP_BAD_LINES_SQL = _with(DELIMITED_CTE) + "\nSELECT line_id, n_fields, verdict FROM verdicts"

NULL_TOKEN_COUNTS_SQL = (
    _with(DELIMITED_CTE)
    + "\nSELECT position, missing, present FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i}::INTEGER AS position, count(*) FILTER (WHERE c{i} IS NULL)::BIGINT AS missing, "
        f"count(c{i})::BIGINT AS present FROM rd"
        for i in range(WIDTH)
    )
    + ")"
)

ORDER_LINES_PER_FILE_SQL = (
    _with(DELIMITED_CTE)
    + f"""
SELECT source_file, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE verdict = 'blank')::BIGINT AS blank,
  count(*) FILTER (WHERE verdict = 'dropped')::BIGINT AS dropped,
  count(*) FILTER (WHERE verdict = 'padded')::BIGINT AS padded,
  count(*) FILTER (WHERE verdict = 'kept')::BIGINT AS kept,
  count(*) FILTER (WHERE verdict IN ('kept', 'padded') AND {null_marker('f[9]')} IS NOT NULL)::BIGINT AS routed
FROM verdicts GROUP BY source_file"""
)

DUPLICATE_ORDER_LINES_SQL = """
SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id
FROM order_lines WHERE trim(line, ' ') <> ''
GROUP BY line HAVING count(*) >= 2"""


def _profile_sql(field: int, rule: str, name: str) -> str:
    return (
        _with(DELIMITED_CTE)
        + f"\nSELECT c{field} AS raw, {rule.replace('X', f'c{field}')} AS {name}, count(*)::BIGINT AS lines "
        + f"FROM rd WHERE c{field} IS NOT NULL GROUP BY c{field}"
    )


DEPARTURE_DATES_SQL = _profile_sql(0, date_rule("X"), "value")
RETURN_DATES_SQL = _profile_sql(23, f"CASE WHEN {gate('X')} THEN {date_rule('X')} END", "value")
DEPARTURE_TIMES_SQL = _profile_sql(21, time_rule("X"), "value")
PASSENGER_COUNTS_SQL = _profile_sql(16, int_rule("X"), "value")
TICKET_CLASS_CODES_SQL = _profile_sql(14, class_rule("X"), "code")
PROMO_FLAGS_SQL = _profile_sql(25, promo_rule("X"), "flag")
ACQUISITION_CHANNELS_SQL = _profile_sql(27, channel_rule("X"), "channel")
COUNTRY_NAMES_SQL = _profile_sql(26, "lower(X)", "value")
ROUTE_DASH_COUNTS_SQL = (
    _with(DELIMITED_CTE)
    + f"\nSELECT c8 AS route, {dashes('c8')}::INTEGER AS dashes, count(*)::BIGINT AS lines FROM rd WHERE c8 IS NOT NULL GROUP BY c8"
)

TICKET_TYPE_CODES_SQL = (
    _with(DELIMITED_CTE)
    + f"""
SELECT raw, dashes, {type_rule('raw', 'dashes')} AS code, count(*)::BIGINT AS lines
FROM (SELECT c18 AS raw, {dashes('c8')}::INTEGER AS dashes FROM rd WHERE c8 IS NOT NULL)
GROUP BY raw, dashes"""
)

FOLD_DIGITS_SQL = (
    _with(DELIMITED_CTE)
    + "\nSELECT position, raw, "
    + folded("raw")
    + """ AS folded, count(*)::BIGINT AS lines FROM (
  SELECT 0::INTEGER AS position, c0 AS raw FROM rd UNION ALL
  SELECT 21, c21 FROM rd UNION ALL
  SELECT 23, c23 FROM rd)
WHERE raw IS NOT NULL GROUP BY position, raw"""
)

NUMERIC_VALUES_SQL = (
    _with(DELIMITED_CTE)
    + """
SELECT position, raw, regexp_full_match(raw, '\\pN+') AS is_numeric, count(*)::BIGINT AS lines FROM (
  SELECT 16::INTEGER AS position, c16 AS raw FROM rd UNION ALL
  SELECT 27, c27 FROM rd)
WHERE raw IS NOT NULL GROUP BY position, raw"""
)

_RULE_FIELDS = [
    ("departure_date", 0),
    ("ticket_class", 14),
    ("no_pax", 16),
    ("ticket_type", 18),
    ("departure_time", 21),
    ("return_date", 23),
    ("has_promo", 25),
    ("country_name", 26),
    ("acquisition_type", 27),
]

CLEANING_QUALITY_REPORT_SQL = (
    _BASE
    + ",\npaired AS (SELECT clean.*, "
    + ", ".join(f"rd.c{p} AS raw_{n}" for n, p in _RULE_FIELDS)
    + " FROM clean JOIN rd USING (line_id))\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{n}' AS column_name, count(raw_{n})::BIGINT AS raw_present, "
        f"count(*) FILTER (WHERE raw_{n} IS NOT NULL AND {n} IS NULL)::BIGINT AS cleaned_null, "
        f"count(*) FILTER (WHERE raw_{n} IS NULL)::BIGINT AS raw_missing FROM paired"
        for n, _ in _RULE_FIELDS
    )
)

ORDERS_BY_ROUTE_SQL = _BASE + """
SELECT destination_route, count(*)::BIGINT AS bookings, sum(no_pax)::BIGINT AS passengers
FROM clean GROUP BY destination_route"""

PASSENGERS_BY_COUNTRY_MONTH_SQL = _BASE + """
SELECT country_name, substr(departure_date, 1, 7) AS month, count(*)::BIGINT AS bookings,
  sum(no_pax)::BIGINT AS passengers
FROM clean GROUP BY country_name, substr(departure_date, 1, 7)"""

TICKET_MIX_SQL = _BASE + """
SELECT ticket_class, ticket_type, count(*)::BIGINT AS bookings FROM clean GROUP BY ticket_class, ticket_type"""

PROMO_RATE_BY_CHANNEL_SQL = _BASE + """
SELECT acquisition_type, count(*)::BIGINT AS bookings,
  count(*) FILTER (WHERE has_promo = 1)::BIGINT AS promo_bookings,
  CASE WHEN count(has_promo) > 0 THEN (count(*) FILTER (WHERE has_promo = 1))::DOUBLE / count(has_promo) END AS promo_rate
FROM clean GROUP BY acquisition_type"""

TOP_ROUTES_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY bookings DESC, destination_route)::INTEGER AS rank, destination_route, bookings
FROM (SELECT destination_route, count(*)::BIGINT AS bookings FROM clean GROUP BY destination_route)
ORDER BY bookings DESC, destination_route LIMIT 20"""

TOP_FLIGHT_CODES_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY bookings DESC, flight_code)::INTEGER AS rank, flight_code, bookings
FROM (SELECT flight_code, count(*)::BIGINT AS bookings FROM clean WHERE flight_code IS NOT NULL GROUP BY flight_code)
ORDER BY bookings DESC, flight_code LIMIT 10"""

DEPARTURE_HOUR_COUNTS_SQL = _BASE + """
SELECT CAST(substr(departure_time, 1, 2) AS INTEGER) AS hour, count(*)::BIGINT AS bookings
FROM clean WHERE departure_time IS NOT NULL GROUP BY 1"""

STAY_LENGTHS_SQL = _BASE + """
SELECT ticket_type, count(*)::BIGINT AS trips, min(days)::INTEGER AS min_days, max(days)::INTEGER AS max_days,
  avg(days)::DOUBLE AS avg_days
FROM (SELECT ticket_type, (CAST(return_date AS DATE) - CAST(departure_date AS DATE)) AS days FROM clean
      WHERE departure_date IS NOT NULL AND return_date IS NOT NULL)
GROUP BY ticket_type"""

ORDER_ROW_INDEX_SQL = _BASE + """
SELECT line_id, (row_number() OVER (ORDER BY departure_date ASC NULLS LAST, flight_code ASC NULLS LAST, line_id) - 1)::BIGINT AS row_idx
FROM clean"""

APPROX_PAX_QUANTILES_SQL = _BASE + """
SELECT country_code, n, vals[CAST(ceil(0.5 * n) AS BIGINT)] AS p50, vals[CAST(ceil(0.9 * n) AS BIGINT)] AS p90
FROM (SELECT country_code, count(*)::BIGINT AS n, list_sort(list(no_pax)) AS vals FROM clean
      WHERE no_pax IS NOT NULL GROUP BY country_code)"""

ORDER_VOLUME_BY_DEPARTURE_MONTH_SQL = _BASE + """
SELECT substr(departure_date, 1, 7) AS month, ticket_type, count(*)::BIGINT AS bookings,
  sum(no_pax)::BIGINT AS passengers, count(DISTINCT flight_code)::BIGINT AS flight_codes
FROM clean GROUP BY 1, 2"""

AIRPORT_PAIR_COUNTS_SQL = _BASE + """
SELECT departure_loc_code, origin_loc_code, count(*)::BIGINT AS bookings,
  count(*) FILTER (WHERE ticket_type = 3)::BIGINT AS return_bookings,
  CASE WHEN count(ticket_type) > 0 THEN (count(*) FILTER (WHERE ticket_type = 3))::DOUBLE / count(ticket_type) END AS return_share
FROM clean GROUP BY departure_loc_code, origin_loc_code"""

ORDER_SQL = {
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_orders_drop_bad_types": CLEAN_ORDERS_DROP_BAD_TYPES_SQL,
    "clean_orders_keep_iso_return": CLEAN_ORDERS_KEEP_ISO_RETURN_SQL,
    "clean_orders_upper_codes": CLEAN_ORDERS_UPPER_CODES_SQL,
    "clean_orders_incremental": CLEAN_ORDERS_SQL,
    "read_delimited": READ_DELIMITED_SQL,
    "skip_bad_lines": SKIP_BAD_LINES_SQL,
    "null_token_counts": NULL_TOKEN_COUNTS_SQL,
    "order_lines_per_file": ORDER_LINES_PER_FILE_SQL,
    "duplicate_order_lines": DUPLICATE_ORDER_LINES_SQL,
    "departure_dates": DEPARTURE_DATES_SQL,
    "return_dates": RETURN_DATES_SQL,
    "departure_times": DEPARTURE_TIMES_SQL,
    "passenger_counts": PASSENGER_COUNTS_SQL,
    "ticket_class_codes": TICKET_CLASS_CODES_SQL,
    "ticket_type_codes": TICKET_TYPE_CODES_SQL,
    "promo_flags": PROMO_FLAGS_SQL,
    "acquisition_channels": ACQUISITION_CHANNELS_SQL,
    "country_names": COUNTRY_NAMES_SQL,
    "route_dash_counts": ROUTE_DASH_COUNTS_SQL,
    "fold_digits": FOLD_DIGITS_SQL,
    "numeric_values": NUMERIC_VALUES_SQL,
    "cleaning_quality_report": CLEANING_QUALITY_REPORT_SQL,
    "orders_by_route": ORDERS_BY_ROUTE_SQL,
    "passengers_by_country_month": PASSENGERS_BY_COUNTRY_MONTH_SQL,
    "ticket_mix": TICKET_MIX_SQL,
    "promo_rate_by_channel": PROMO_RATE_BY_CHANNEL_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "top_flight_codes": TOP_FLIGHT_CODES_SQL,
    "departure_hour_counts": DEPARTURE_HOUR_COUNTS_SQL,
    "stay_lengths": STAY_LENGTHS_SQL,
    "order_row_index": ORDER_ROW_INDEX_SQL,
    "approx_pax_quantiles": APPROX_PAX_QUANTILES_SQL,
    "order_volume_by_departure_month": ORDER_VOLUME_BY_DEPARTURE_MONTH_SQL,
    "airport_pair_counts": AIRPORT_PAIR_COUNTS_SQL,
}
