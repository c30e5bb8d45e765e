"""Number parsing expressions for text typed by people or scraped from pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.text import strip_spaces

# A plain decimal number: optional sign, digits with at most one point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Unsigned digits with at most one point (no sign, no exponent).
_UNSIGNED_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# First run of digits, commas and points that starts and ends with a digit.
_PRICE_RUN = r"[0-9]([0-9,.]*[0-9])?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_number(c: Column | str) -> Column:
    """Read stripped text as a double only when it is a plain decimal number.

    A guard is needed because a bare cast also accepts ``NaN``, ``Infinity``
    and Java suffixes such as ``12d``.
    """
    s = strip_spaces(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def parse_decimal_comma(c: Column | str, signed: bool = True) -> Column:
    """Turn every comma into a point, then read a plain number (else null).

    ``12,5`` gives 12.5; ``1,234.56`` has two points and gives null.
    """
    s = F.replace(strip_spaces(c), F.lit(","), F.lit("."))
    pattern = _PLAIN_NUMBER if signed else _UNSIGNED_NUMBER
    return F.when(s.rlike(pattern), s.try_cast("double"))


def parse_count_with_suffix(c: Column | str) -> Column:
    """Read a review-style count: ``87``, ``1,234`` or ``1.1K`` (thousands).

    A trailing K or k multiplies the number before it by 1000, rounded to the
    nearest integer; otherwise commas are dropped and the rest must be digits.
    """
    s = strip_spaces(c)
    head = F.substring(s, 1, F.greatest(F.length(s) - 1, F.lit(0)))
    thousands = F.round(head.try_cast("decimal(20,6)") * F.lit(1000)).try_cast("bigint")
    digits = F.replace(s, F.lit(","), F.lit(""))
    plain = F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))
    has_k = s.rlike(r"[Kk]$")
    return F.when(has_k & head.rlike(_UNSIGNED_NUMBER), thousands).when(~has_k, plain)


def parse_price_text(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Take the first number-like run of a price text, drop commas, read a decimal.

    ``₹3,030.50`` gives 3030.50; ``Currently unavailable`` gives null.
    """
    run = F.regexp_extract(_col(c), _PRICE_RUN, 0)
    cleaned = F.replace(run, F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(_UNSIGNED_NUMBER), cleaned.try_cast(f"decimal({precision},{scale})"))


def round_half_up_cents(c: Column | str, precision: int = 18) -> Column:
    """Round a double to cents, half up, as a decimal; NaN becomes null."""
    x = _col(c)
    return F.when(~F.isnan(x), F.round(x, 2).try_cast(f"decimal({precision},2)"))


def number_or_default(c: Column | str, as_type: str, default=None) -> Column:
    """Cast a numeric value (truncating toward zero for integers); NaN and null
    take ``default``.  Malformed text is not defaulted: it stays null so rule
    checks can report it."""
    x = _col(c)
    value = F.when(~F.isnan(x.cast("double")), x).try_cast(as_type)
    return value if default is None else F.coalesce(value, F.lit(default).cast(as_type))
