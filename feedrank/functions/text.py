"""Text expressions: labels, caps, previews, blank checks and name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex classes: \p{Nd} is every Unicode decimal digit (ASCII, full-width,
# other scripts); \s alone would miss the full-width ones.
_DIGITS = r"\p{Nd}"
# Unicode white space as Java's \p{IsWhite_Space} defines it (includes U+3000, NBSP).
_BLANK = r"\A\p{IsWhite_Space}*\z"

MAX_CONTENT_CHARS = 2147483647

# The code points with the Unicode White_Space property (Python's str.strip
# would also strip the separators U+001C to U+001F, which are not white space).
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_category(label: Column) -> Column:
    """Folder label to stored category: every Unicode decimal digit removed."""
    return F.regexp_replace(label, _DIGITS, "")


def parent_folder(path: Column) -> Column:
    """The path segment just before the file name."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def truncate_chars(content: Column, max_chars: int = MAX_CONTENT_CHARS) -> Column:
    """The first ``max_chars`` code points; NULL stays NULL."""
    return F.when(F.length(content) > max_chars, F.substring(content, 1, max_chars)).otherwise(content)


def preview(content: Column, n: int = 100) -> Column:
    """Feed-card preview: text over ``n`` code points becomes its first ``n``
    plus '...'; NULL becomes ''."""
    return (
        F.when(content.isNull(), F.lit(""))
        .when(F.length(content) > n, F.concat(F.substring(content, 1, n), F.lit("...")))
        .otherwise(content)
    )


def is_blank(content: Column) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return content.rlike(_BLANK)


def normalize_newlines(content: Column) -> Column:
    """CRLF and lone CR become LF, as text-mode reading does."""
    return F.regexp_replace(content, "\r\n?", "\n")


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Lenient login form: outer white space stripped, NFC, full case folding.

    Spark has no NFC normaliser or full case folding, so this one small helper
    runs in Python, Arrow-batched on the executors."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip(WHITE_SPACE)).casefold()
    )
