"""Column expressions for cleaning and splitting scraped text.

Whitespace means Unicode whitespace throughout, including non-breaking spaces.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
)


def remove_markers(text: Column, markers: Iterable[str]) -> Column:
    """Remove each literal marker from the text, in the given order."""
    for marker in markers:
        text = replace(text, lit(marker))
    return text


def remove_parentheses(text: Column) -> Column:
    """Remove parentheses, e.g. from the tokens ``78.10(`` and ``12)`` of ``78.10( 12)``."""
    return translate(text, "()", "")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace. The built-in ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split the text on the first separator. The second part is null if there is no separator."""
    parts = split(text, separator, 2)
    return get(parts, 0), get(parts, 1)


def name_after_rank(text: Column) -> Column:
    """Extract the name from a padded ``rank name`` string, or null if it is a single word."""
    _, name = split_once(strip_whitespace(text), " ")
    return strip_whitespace(name)


def split_fields(text: Column) -> Column:
    """Split the text on whitespace into an array of non-empty fields."""
    return regexp_extract_all(text, lit(r"(?U)\S++"), 0)


def normalize_header(name: Column) -> Column:
    """Replace each space in a column name with an underscore."""
    return translate(name, " ", "_")
