"""Column -> Column helpers for cleaning and parsing text, numbers and dates."""

from starweave.functions.dates import (
    calendar_parts, date_key, month_name, parse_date, parse_timestamp, run_id, utc_stamp_text,
    weekday_name,
)
from starweave.functions.numbers import (
    number_or_default, parse_count_with_suffix, parse_decimal_comma, parse_plain_number,
    parse_price_text, round_half_up_cents,
)
from starweave.functions.text import (
    blank_to_null, normalize_null_tokens, strip_spaces, title_case_words,
)

__all__ = [
    "blank_to_null", "calendar_parts", "date_key", "month_name", "normalize_null_tokens",
    "number_or_default", "run_id", "utc_stamp_text",
    "parse_count_with_suffix", "parse_date", "parse_decimal_comma", "parse_plain_number",
    "parse_price_text", "parse_timestamp", "round_half_up_cents", "strip_spaces",
    "title_case_words", "weekday_name",
]
