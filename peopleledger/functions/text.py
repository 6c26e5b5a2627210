"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters, or a run of anything else; title case works run by run.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters only (tabs stay)."""
    return F.trim(col)


def strip_whitespace(col: Column) -> Column:
    """Remove all surrounding white space, tabs and newlines included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    ``full-time`` gives ``Full-Time`` and ``o'neil`` gives ``O'Neil``, unlike
    ``initcap``, which only splits on spaces. NULL stays NULL.
    """
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def contains_any(col: Column, terms) -> Column:
    """Case-insensitive substring test against any of ``terms``."""
    upper = F.upper(col)
    out = F.lit(False)
    for term in terms:
        out = out | upper.contains(term.upper())
    return out


def first_word_upper(col: Column) -> Column:
    """The first white-space separated word, upper-cased."""
    return F.upper(F.regexp_extract(col, r"^\s*(\S+)", 1))
