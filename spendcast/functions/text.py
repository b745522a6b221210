"""Text cleaning expressions: Unicode-aware trimming, null tokens and name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" after trimming, as spreadsheet exports write them.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Every white-space character in the Unicode sense (Python's str.isspace): ASCII white
# space, the four information separators, next line, the no-break and other space
# separators of category Z, and the line and paragraph separators. Trimming strips these
# from both ends; the built-in trim would strip only the ASCII space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


# Texts that begin and end with a visible ASCII character have nothing to trim.
VISIBLE_ENDS = r"[!-~](?:.*[!-~])?\z"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_text(col: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trim, then turn a null token into a null.

    Most texts need neither. One pattern finds these, which is much faster than trimming them.
    """
    text = F.col(col) if isinstance(col, str) else col
    tokens = "|".join(re.escape(t) for t in null_tokens)
    stripped = strip_text(text)
    return (F.when(text.rlike(rf"^(?!(?:{tokens})\z){VISIBLE_ENDS}"), text)
            .when(stripped.isin(list(null_tokens)), F.lit(None).cast("string")).otherwise(stripped))


def normalise_name(col: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trim, null-token and lower-case: the join form of an item name."""
    return F.lower(clean_text(col, null_tokens))


def canonical_id(col: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Trimmed id text with a spreadsheet float suffix (``12345.0``) removed."""
    return F.regexp_replace(clean_text(col, null_tokens), r"^(\d+)\.0$", "$1")


# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def is_numeric_zero(col: Column | str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the trimmed text reads as the number 0 (``0``, ``0.0``, ``00``); else false."""
    text = clean_text(col, null_tokens)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.coalesce(value == F.lit(0.0), F.lit(False))
