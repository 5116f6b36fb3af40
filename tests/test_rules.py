"""Column rules against worked examples, and properties that must hold for any text."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import (
    acquisition_channel,
    count_char,
    email_provider,
    fill_ticket_type,
    fold_digits,
    is_numeric,
    normalize_date,
    normalize_return_date,
    normalize_time,
    null_tokens,
    promo_flag,
    ticket_class_code,
    ticket_type_code,
    to_int,
)

AR = "".join(chr(0x0660 + i) for i in range(10))
FA = "".join(chr(0x06F0 + i) for i in range(10))


def ar(text: str) -> str:
    return "".join(AR[int(c)] if c.isdigit() else c for c in text)


def fa(text: str) -> str:
    return "".join(FA[int(c)] if c.isdigit() else c for c in text)


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r.y for r in df.select("i", fn(F.col("x")).alias("y")).orderBy("i").collect()]


def check(spark, fn, cases):
    got = apply(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_email_provider(spark):
    check(
        spark,
        email_provider,
        [("a@example.com", "example.com"), ("a@b@Mail.ORG", "Mail.ORG"), ("plain", "plain"), ("a@", ""), (None, None)],
    )


def test_count_char(spark):
    check(spark, lambda c: count_char(c, "-"), [("CDG", 0), ("CDG-SIN", 1), ("CDG-SIN-CDG", 2), ("A--B-C", 3), (None, None)])


def test_ticket_type_code(spark):
    cases = [
        ("Multi-City", 1),
        ("ONE WAY", 2),
        ("Return", 3),
        ("multi return", 1),
        ("return one", 2),
        ("none", 2),
        ("Round Trip", None),
        ("6ab", None),
        (None, None),
    ]
    check(spark, ticket_type_code, cases)


def test_fill_ticket_type(spark):
    df = spark.createDataFrame(
        [(0, None, "A-B"), (1, None, "A-B-A"), (2, None, "A-B-C-D"), (3, None, "A"), (4, "Return", "A-B")],
        "i int, t string, r string",
    )
    got = [r.y for r in df.select("i", fill_ticket_type(F.col("t"), F.col("r")).alias("y")).orderBy("i").collect()]
    assert got == ["one way", "return", "multicity", None, "Return"]


def test_promo_flag(spark):
    cases = [
        ("SAVE15", 1),
        ("123", 1),
        ("", 1),
        ("No-PromoCode", 0),
        ("save15", 0),
        ("my special", 1),
        ("Special", 0),
        ("skywards-x", 1),
        ("Skywards", 0),
        ("EARLY BIRD", 0),
        ("SAVE15\n", 0),
        (None, None),
    ]
    check(spark, promo_flag, cases)


def test_acquisition_channel(spark):
    cases = [
        ("(none)", None),
        ("(not set)", None),
        ("notification", None),
        ("None", "none"),
        ("E-Mail", "email"),
        ("Social Mail", "email"),
        ("Paid Social", "social_media"),
        ("42", None),
        (ar("42"), None),
        ("4.2", "4.2"),
        ("CPC", "cpc"),
        (None, None),
    ]
    check(spark, acquisition_channel, cases)


def test_ticket_class_code(spark):
    cases = [
        ("FF", 1),
        ("JY", 2),
        ("W", 3),
        ("YY", 4),
        ("yy", None),
        ("first", 1),
        ("Business", 2),
        ("BUSINESS", 2),
        ("Premium Economy", 4),
        ("Flex Economy", 1),
        ("Z", None),
        (None, None),
    ]
    check(spark, ticket_class_code, cases)


def test_is_numeric(spark):
    cases = [("12", True), (ar("12"), True), ("½", True), ("-1", False), ("1.5", False), ("2.0", False), (" 2", False), ("", False)]
    check(spark, is_numeric, cases)


def test_fold_digits(spark):
    check(spark, fold_digits, [(ar("20:08"), "20:08"), (fa("19"), "19"), ("ab1", "ab1"), (None, None)])


def test_normalize_date(spark):
    cases = [
        ("2015-09-03", "2015-09-03"),
        ("9/3/2015", "2015-09-03"),
        ("13/9/2015", "2015-09-13"),
        ("9/3/15", "2015-09-03"),
        ("9/3/2015 0:00", "2015-09-03"),
        ("03Sep15", "2015-09-03"),
        ("20150903", "2015-09-03"),
        ("2015/09/20", "2015-09-20"),
        (ar("2015-09-20"), "2015-09-20"),
        ("  9/3/2015  ", "2015-09-03"),
        ("2/30/2015", None),
        ("TBD", None),
        ("junk", None),
        ("03sep15", None),
        (None, None),
    ]
    check(spark, normalize_date, cases)


def test_normalize_return_date(spark):
    cases = [
        ("9/20/2015", "2015-09-20"),
        ("2015/09/20", "2015-09-20"),
        ("2015-09-20", None),
        (ar("2015-09-20"), "2015-09-20"),
        ("junk", None),
        ("x/y", None),
        (None, None),
    ]
    check(spark, normalize_return_date, cases)
    check(spark, lambda c: normalize_return_date(c, gated=False), [("2015-09-20", "2015-09-20")])


def test_normalize_time(spark):
    cases = [
        ("07:45:00", "07:45:00"),
        ("7:5:3", "07:05:03"),
        (ar("20:08:51"), "20:08:51"),
        (fa("22:53:27"), "22:53:27"),
        ("7:45:00 PM", None),
        ("junk", None),
        ("20:08", None),
        ("25:00:00", None),
        ("24:00:00", None),
        ("23:60:00", None),
        ("008:05:03", None),
        ("12:00:00\n", None),
        (None, None),
    ]
    check(spark, normalize_time, cases)


def test_to_int(spark):
    cases = [(" 2", 2), ("-1", -1), ("0", 0), ("2.0", None), (ar("3"), None), ("N/A", None), ("99999999999", None), (None, None)]
    check(spark, to_int, cases)


def test_null_tokens(spark):
    markers = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]
    got = apply(spark, null_tokens, markers + ["None", " NA", "na"])
    assert got == [None] * len(markers) + ["None", " NA", "na"]


texts = st.text(alphabet=st.sampled_from(list("0123456789/-: aAFJWYmonetSp") + list(AR) + list(FA)), max_size=14)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=30))
def test_rules_never_fail_and_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    out = df.select(
        normalize_date(F.col("x")).alias("d"),
        normalize_time(F.col("x")).alias("t"),
        fold_digits(F.col("x")).alias("f"),
        ticket_class_code(F.col("x")).alias("c"),
        acquisition_channel(F.col("x")).alias("a"),
        to_int(F.col("x")).alias("n"),
    )
    again = out.select(
        "d", normalize_date(F.col("d")).alias("d2"),
        "t", normalize_time(F.col("t")).alias("t2"),
        "f", fold_digits(F.col("f")).alias("f2"),
    ).collect()
    for r in again:
        assert r.d == r.d2
        assert r.t == r.t2
        assert r.f == r.f2
    for x, r in zip(values, df.select(fold_digits(F.col("x")).alias("f")).collect()):
        assert len(r.f) == len(x)


@pytest.mark.parametrize("value", ["2015-02-29", "2016-02-29", "2016-13-01", "0/1/2015"])
def test_calendar_validity(spark, value):
    got = apply(spark, normalize_date, [value])[0]
    assert got == ("2016-02-29" if value == "2016-02-29" else None)


def test_classify_first_match_and_default(spark):
    from sluice.functions import classify, contains_ci

    def rule(c):
        return classify([(contains_ci(c, "google"), "search"), (c.contains("ref"), "referral")], default="other")

    check(spark, rule, [("Google Ads", "search"), ("ref google", "search"), ("ref site", "referral"), ("x", "other"), (None, "other")])
    check(spark, lambda c: classify([(c == "a", 1)]), [("a", 1), ("b", None)])


def test_map_values_runs_caller_functions_safely(spark):
    from sluice.functions import map_values

    def shout(value: str) -> str:
        if value == "boom":
            raise ValueError("bad value")
        return value.strip().upper()

    check(spark, lambda c: map_values(c, shout), [(" a ", "A"), ("boom", None), (None, None), ("b", "B")])
    check(spark, lambda c: map_values(c, len, "int"), [("abc", 3), (None, None)])
