"""DuckDB SQL that states the results of the user response, fetch and packed-record
queries independently of Spark (views ``user_responses``, ``fetch_targets``,
``bank_pages`` and ``packed_orders``)."""

from __future__ import annotations

from sluice.plans.orders_sql import (
    class_rule,
    dashes,
    date_rule,
    gate,
    int_rule,
    null_marker,
    promo_rule,
    time_rule,
    type_rule,
)

CLASSIFIED_CTE = """
classified AS (
  SELECT response_id, target_id, fetched_at, status, body,
    CASE WHEN body IS NULL THEN 'missing'
         WHEN NOT json_valid(body) THEN 'invalid'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY' THEN 'error'
         WHEN json_array_length(body, '$.results') = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM user_responses
)"""


def _int_field(path: str) -> str:
    return (
        f"CASE WHEN json_type(u, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(u, '{path}') AS BIGINT) END"
    )


RECORDS_CTE = (
    CLASSIFIED_CTE
    + """,
elems AS (
  SELECT response_id, fetched_at,
    unnest(json_extract(body, '$.results[*]')) AS e,
    unnest(range(json_array_length(body, '$.results')::BIGINT)) AS pos
  FROM classified WHERE outcome = 'ok'
),
users AS (
  SELECT response_id, fetched_at, pos::INTEGER AS pos, json_extract(e, '$.user') AS u
  FROM elems WHERE json_type(e, '$.user') = 'OBJECT'
),
records AS (
  SELECT response_id, pos,
    json_extract_string(u, '$.email') AS email,
    json_extract_string(u, '$.gender') AS gender,
    json_extract_string(u, '$.username') AS username,
    json_extract_string(u, '$.phone') AS phone,
    """
    + _int_field("$.registered")
    + """ AS registered,
    """
    + _int_field("$.dob")
    + """ AS dob,
    json_extract_string(u, '$.location.city') AS city,
    json_extract_string(u, '$.location.state') AS state,
    json_extract_string(u, '$.name.last') AS last,
    fetched_at
  FROM users
)"""
)

_PROVIDER = "CASE WHEN email IS NULL THEN NULL ELSE string_split(email, '@')[-1] END"

CLASSIFY_RESPONSES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT response_id, status, outcome,
  (CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.results') ELSE 0 END)::BIGINT AS n_records
FROM classified"""

LAND_USER_RECORDS_SQL = "WITH " + RECORDS_CTE + """
SELECT response_id, pos, email, gender, username, phone, registered, dob, city, state, last FROM records"""

PROVIDER_COUNTS_SQL = "WITH " + RECORDS_CTE + f"""
SELECT gender, {_PROVIDER} AS email_provider, count(*)::BIGINT AS count FROM records GROUP BY 1, 2"""

USERS_BY_GENDER_STATE_SQL = "WITH " + RECORDS_CTE + """
SELECT gender, state, count(*)::BIGINT AS records FROM records GROUP BY gender, state"""

DISTINCT_USERS_PER_PROVIDER_SQL = "WITH " + RECORDS_CTE + f"""
SELECT {_PROVIDER} AS email_provider, count(DISTINCT username)::BIGINT AS users, count(*)::BIGINT AS records
FROM records GROUP BY 1"""

LATEST_USER_PROFILES_SQL = "WITH " + RECORDS_CTE + """
SELECT username, email, gender, city, state, last, phone, registered, dob, response_id, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM records WHERE username IS NOT NULL)
WHERE rn = 1"""

USER_IDENTITY_CLUSTERS_SQL = "WITH RECURSIVE " + RECORDS_CTE + """,
named AS (SELECT DISTINCT username FROM records WHERE username IS NOT NULL),
keys AS (
  SELECT DISTINCT username, 'email:' || email AS k FROM records WHERE username IS NOT NULL AND email IS NOT NULL
  UNION
  SELECT DISTINCT username, 'phone:' || phone FROM records WHERE username IS NOT NULL AND phone IS NOT NULL
),
links AS (SELECT DISTINCT a.username AS u1, b.username AS u2 FROM keys a JOIN keys b USING (k)),
reach(u, v) AS (
  SELECT username, username FROM named
  UNION
  SELECT reach.u, links.u2 FROM reach JOIN links ON reach.v = links.u1
)
SELECT u AS username, min(v) AS cluster_id FROM reach GROUP BY u"""

RESPONSE_OUTCOME_COUNTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT status, outcome, count(*)::BIGINT AS responses,
  sum(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.results') ELSE 0 END)::BIGINT AS records
FROM classified GROUP BY status, outcome"""

KL_WALL_CLOCK_SQL = """
SELECT response_id, timezone('Asia/Kuala_Lumpur', fetched_at) AS fetched_kl FROM user_responses"""

FETCH_OUTCOMES_SQL = """
WITH arrivals AS (
  SELECT target_id, fetched_at FROM bank_pages UNION ALL SELECT target_id, fetched_at FROM user_responses
),
per_target AS (SELECT target_id, count(*) AS fetches, max(fetched_at) AS last_fetched_at FROM arrivals GROUP BY target_id)
SELECT t.target_id, t.source, t.url, coalesce(p.fetches, 0)::BIGINT AS fetches, p.last_fetched_at
FROM fetch_targets t LEFT JOIN per_target p USING (target_id)"""

STREAM_PROVIDER_COUNTS_SQL = PROVIDER_COUNTS_SQL


def _tok(i: int) -> str:
    return null_marker(f"toks[{i + 1}]")


def messages_cte(carry: str = "") -> str:
    """Distinct messages and their tokens; ``carry`` names extra columns to keep."""
    extra = f"{carry}, " if carry else ""
    return f"""
messages AS (
  SELECT DISTINCT ON (record_id) record_id, {extra}string_split(record, '|') AS toks
  FROM packed_orders WHERE record IS NOT NULL
),
tokens AS (
  SELECT record_id, {extra}{", ".join(f"{_tok(i)} AS t{i}" for i in range(25))} FROM messages
)"""


MESSAGES_CTE = messages_cte()

PARSE_ORDER_RECORD_SQL = "WITH " + MESSAGES_CTE + f"""
SELECT record_id, t0 AS country_code, t2 AS lanaguage_code, t4 AS flight_code,
  {date_rule('t5')} AS departure_date, t7 AS destination_route, t9 AS departure_loc_code,
  t11 AS origin_loc_code, t13 AS ticket_class, {int_rule('t15')} AS no_pax, t17 AS ticket_type,
  {date_rule('t19')} AS departure_date_iso, {time_rule('t20')} AS departure_time,
  {date_rule('t22')} AS return_date, t24 AS promo
FROM tokens"""

STREAM_PACKED_ORDERS_SQL = "WITH " + MESSAGES_CTE + f"""
SELECT record_id, {date_rule('t5')} AS departure_date, t0 AS country_code, t2 AS lanaguage_code,
  t4 AS flight_code, t7 AS destination_route, t9 AS departure_loc_code, t11 AS origin_loc_code,
  {class_rule('t13')} AS ticket_class, {int_rule('t15')} AS no_pax, {type_rule('t17', dashes('t7'))} AS ticket_type,
  {time_rule('t20')} AS departure_time, CASE WHEN {gate('t22')} THEN {date_rule('t22')} END AS return_date,
  {promo_rule('t24')} AS has_promo
FROM tokens WHERE t7 IS NOT NULL"""

STREAM_BOOKINGS_BY_DEPARTURE_DATE_SQL = "WITH " + MESSAGES_CTE + f"""
SELECT departure_date, count(*)::BIGINT AS bookings, sum(no_pax)::BIGINT AS passengers FROM (
  SELECT {date_rule('t5')} AS departure_date, {int_rule('t15')} AS no_pax FROM tokens)
GROUP BY departure_date"""

LATE_PACKED_MESSAGES_SQL = "WITH " + messages_cte("received_at") + f"""
SELECT strftime(arrival, '%Y-%m-%d') AS arrival_date, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE departure IS NULL)::BIGINT AS undated,
  count(*) FILTER (WHERE departure < arrival)::BIGINT AS departed_before_arrival
FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival, CAST({date_rule('t5')} AS DATE) AS departure FROM tokens)
GROUP BY arrival"""

USER_SQL = {
    "classify_responses": CLASSIFY_RESPONSES_SQL,
    "land_user_records": LAND_USER_RECORDS_SQL,
    "provider_counts": PROVIDER_COUNTS_SQL,
    "users_by_gender_state": USERS_BY_GENDER_STATE_SQL,
    "distinct_users_per_provider": DISTINCT_USERS_PER_PROVIDER_SQL,
    "latest_user_profiles": LATEST_USER_PROFILES_SQL,
    "user_identity_clusters": USER_IDENTITY_CLUSTERS_SQL,
    "response_outcome_counts": RESPONSE_OUTCOME_COUNTS_SQL,
    "kl_wall_clock": KL_WALL_CLOCK_SQL,
    "fetch_outcomes": FETCH_OUTCOMES_SQL,
    "stream_provider_counts": STREAM_PROVIDER_COUNTS_SQL,
    "parse_order_record": PARSE_ORDER_RECORD_SQL,
    "stream_packed_orders": STREAM_PACKED_ORDERS_SQL,
    "stream_bookings_by_departure_date": STREAM_BOOKINGS_BY_DEPARTURE_DATE_SQL,
    "late_packed_messages": LATE_PACKED_MESSAGES_SQL,
}
