"""Tokenizers as column expressions (JVM-side, no Python worker)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() sees it: Unicode space separators (Zs, which
# include U+00A0 and U+3000), tab, line feed, vertical tab, form feed, carriage
# return, the separators U+001C to U+001F, next line U+0085, and the line and
# paragraph separators U+2028 and U+2029.  The pattern is valid in Java and RE2.
WHITESPACE_CLASS = r"\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}"
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_space(value: Column | str) -> Column:
    """Cut a line at every single U+0020 space, as Java's ``String.split(" ")``.

    Empty pieces before or between spaces are kept; trailing empty pieces are
    dropped, so a non-empty line of only spaces gives no tokens and the empty
    line gives one empty token.  Tabs and other whitespace stay inside tokens.
    """
    v = _col(value)
    trimmed = F.rtrim(v)  # Spark's rtrim removes U+0020 only
    return (F.when((v != F.lit("")) & (trimmed == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def tokenize_whitespace(value: Column | str) -> Column:
    """The maximal runs of non-whitespace characters, as Python's ``str.split()``."""
    return F.regexp_extract_all(_col(value), F.lit(TOKEN_PATTERN), 0)


def contains_token(tokens: Column, token: str) -> Column:
    """True when the token array holds ``token`` exactly (case-sensitive)."""
    return F.array_contains(tokens, F.lit(token))


def parent_folder(path: Column | str) -> Column:
    """The part of a path before its last ``/``."""
    p = _col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def last_folder_name(path: Column | str) -> Column:
    """The name of the folder that holds a file, e.g. ``access`` for ``/a/access/x.log``."""
    p = _col(path)
    return F.regexp_extract(p, r"([^/]*)/[^/]*$", 1)
