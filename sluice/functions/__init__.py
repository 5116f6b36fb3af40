"""Column functions for the cleaning rules; each maps ``Column -> Column`` and never fails."""

from sluice.functions.clock import KUALA_LUMPUR, instant, stamp_now, to_wall_clock, utc_wall_clock
from sluice.functions.dates import (
    DEFAULT_DATE_PATTERNS,
    DatePattern,
    normalize_date,
    normalize_return_date,
    normalize_time,
    to_int,
)
from sluice.functions.rules import (
    acquisition_channel,
    classify,
    contains_ci,
    fill_ticket_type,
    promo_flag,
    ticket_class_code,
    ticket_type_code,
)
from sluice.functions.text import (
    NULL_TOKENS,
    count_char,
    email_provider,
    fold_digits,
    html_escape,
    is_numeric,
    lower_text,
    null_tokens,
    upper_text,
)
from sluice.functions.udf import map_values

__all__ = [
    "DEFAULT_DATE_PATTERNS",
    "DatePattern",
    "KUALA_LUMPUR",
    "NULL_TOKENS",
    "acquisition_channel",
    "classify",
    "contains_ci",
    "count_char",
    "email_provider",
    "fill_ticket_type",
    "fold_digits",
    "html_escape",
    "instant",
    "is_numeric",
    "lower_text",
    "map_values",
    "normalize_date",
    "normalize_return_date",
    "normalize_time",
    "null_tokens",
    "promo_flag",
    "stamp_now",
    "ticket_class_code",
    "ticket_type_code",
    "to_int",
    "to_wall_clock",
    "upper_text",
    "utc_wall_clock",
]
