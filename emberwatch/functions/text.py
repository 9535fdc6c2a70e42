"""Exact string matching and display labels."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string. ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so that Unicode homoglyphs remain distinct."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_spelling(text: Column, spellings: Sequence[str]) -> Column:
    """Return the matching canonical spelling or null, after trimming and ignoring ASCII case."""
    lookup = F.map_from_arrays(
        F.lit([s.lower() for s in spellings]), F.lit(list(spellings))
    )
    return F.try_element_at(lookup, ascii_lower(F.trim(text)))


def display_label(name: Column) -> Column:
    """Format a column name as a chart title, e.g. ``burn_rate`` as ``Burn Rate``."""
    return F.initcap(F.translate(name, "_", " "))
