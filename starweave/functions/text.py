"""Text cleaning expressions; all run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, trimmed from both ends of text: tab,
# line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space (U+2000 to
# U+200A), line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space.
WHITE_SPACE = "".join(chr(cp) for cp in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

# Text that stands for "no value" in the raw exports, compared case-insensitively.
NULL_TOKENS = ("", "nan", "none")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces.

    A character-set trim, not a regular expression, so it stays cheap on
    every text column of every row.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Strip outer white space; an empty result becomes null."""
    s = strip_spaces(c)
    return F.when(s != "", s)


def normalize_null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Strip outer white space and null the placeholder tokens (any case)."""
    s = strip_spaces(c)
    return F.when(~F.lower(s).isin(*tokens), s)


def title_case_words(c: Column | str) -> Column:
    """Give every run of letters an upper-case first letter and a lower-case rest.

    ``ana-maría o'neil`` becomes ``Ana-María O'Neil``: unlike ``initcap``, a run
    starts after any non-letter, not only after a space.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))
