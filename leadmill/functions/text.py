"""Text cleaning and search helpers. These handle all Unicode whitespace, whereas `trim` only removes spaces."""

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same characters for use in a regex character class. Java matches this form ten times faster than the list above.
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(text, F.lit(""))


def clean(text: Column | str) -> Column:
    """Trim leading and trailing whitespace and replace nulls with empty strings."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


@cache
def cleaned(name: str) -> Column:
    """Trim a column and replace nulls with empty strings, preserving the column name.

    Trimming by a character set scans the whole string. Nearly all values start and end with a printable ASCII
    character, so two much cheaper range checks let them skip the trim.
    """
    text = f"coalesce(`{name}`, '')"
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= binary('!') AND {last_byte} <= binary('~')"
    return F.expr(f"if({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))").alias(
        name
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with nulls so that aggregates skip them."""
    return F.nullif(text, F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"[{WHITE_SPACE_CLASS}]+", " ")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a literal, case-sensitive substring."""
    return text.rlike("|".join(re.escape(keyword) for keyword in keywords))


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
