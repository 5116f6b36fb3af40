"""Ordered first-match coding rules for the free-text order fields.

Each rule is one ``CASE WHEN`` expression, so it runs inside generated code with the
rest of the projection. ``classify`` builds such an expression from caller rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import count_char, is_numeric


def _value(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def classify(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First matching ``(predicate, value)`` pair wins; ``default`` when none matches.

    A predicate that evaluates to null counts as not matching.
    """
    if not rules:
        return _value(default)
    expr = None
    for predicate, value in rules:
        expr = F.when(predicate, _value(value)) if expr is None else expr.when(predicate, _value(value))
    return expr.otherwise(_value(default)) if default is not None else expr


def contains_ci(c: Column, needle: str) -> Column:
    """Substring test ignoring case."""
    return F.lower(c).contains(needle.lower())


def fill_ticket_type(ticket_type: Column, route: Column) -> Column:
    """Keep a present ticket type; else derive it from the route's dash count.

    One dash is a one-way trip, two a return, three or more a multi-city trip, and a
    route without dashes leaves the type missing.
    """
    return fill_ticket_type_by_dashes(ticket_type, count_char(route, "-"))


def fill_ticket_type_by_dashes(ticket_type: Column, dashes: Column) -> Column:
    """``fill_ticket_type`` given the route's dash count instead of the route."""
    derived = classify([(dashes == 1, "one way"), (dashes == 2, "return"), (dashes >= 3, "multicity")])
    return F.coalesce(ticket_type, derived)


def ticket_type_code(c: Column) -> Column:
    """1 multi-city, 2 one way, 3 return, by substring ignoring case; else null."""
    return classify(
        [(contains_ci(c, "multi"), 1), (contains_ci(c, "one"), 2), (contains_ci(c, "return"), 3)]
    ).cast("int")


def promo_flag(c: Column) -> Column:
    """1 for a code of only A-Z and 0-9, or text containing 'special' or 'skywards'
    (case-sensitive); 0 otherwise; null stays null."""
    real = c.rlike(r"^[A-Z0-9]*\z") | c.contains("special") | c.contains("skywards")
    return F.when(c.isNotNull(), F.when(real, 1).otherwise(0)).cast("int")


def acquisition_channel(c: Column) -> Column:
    """Normalise an acquisition type to a lower-case channel.

    Placeholders containing 'none' or 'not' (case-sensitive) and pure numerals give
    null; anything mentioning mail is 'email' and social is 'social_media'.
    """
    return classify(
        [
            (c.contains("none") | c.contains("not"), F.lit(None).cast("string")),
            (contains_ci(c, "mail"), "email"),
            (contains_ci(c, "social"), "social_media"),
            (is_numeric(c), F.lit(None).cast("string")),
        ],
        default=F.lower(c),
    )


def ticket_class_code(c: Column) -> Column:
    """1 first, 2 business, 3 premium economy, 4 economy.

    The fare-class letter F, J, W or Y in first position decides (case-sensitive);
    otherwise the words first, business or economy, ignoring case.
    """
    first = F.left(c, F.lit(1))
    return classify(
        [
            (first == "F", 1),
            (first == "J", 2),
            (first == "W", 3),
            (first == "Y", 4),
            (contains_ci(c, "first"), 1),
            (contains_ci(c, "business"), 2),
            (contains_ci(c, "economy"), 4),
        ]
    ).cast("int")
