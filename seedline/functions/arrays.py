"""Array helpers for splitting tokens into records and embedding small tables as literals."""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, from_json, lit, size, transform


def array_indices(items: Column) -> Column:
    """Return an array's zero-based indices. Unlike ``sequence``, empty input gives empty output."""
    return transform(items, lambda _, index: index)


def chunk_tokens(tokens: Column, width: int) -> Column:
    """Split tokens into consecutive records of ``width`` tokens, dropping any remainder."""
    starts = F.filter(
        array_indices(tokens), lambda i: (i % width == 0) & (i + width <= size(tokens))
    )
    return transform(starts, lambda start: F.slice(tokens, start + 1, width))


def slice_at_markers(
    tokens: Column, width: Column | int, is_marker: Callable[[Column], Column]
) -> Column:
    """Return a record of ``width`` tokens starting at each marker token.

    Records may overlap, and are truncated at the end of the array.
    """
    starts = F.filter(array_indices(tokens), lambda index: is_marker(tokens[index]))
    return transform(starts, lambda start: F.slice(tokens, start + 1, width))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so that Spark does not recompute it at each reference.

    The optimizer may inline a plain column into a downstream lambda or filter, where it is
    evaluated once per array element. Generator output is never inlined.
    """
    return explode(array(value))


def is_in_values(expression: str, values: Collection[int | str]) -> Column:
    """Build an ``IN`` predicate for a SQL expression and any number of ints or simple strings."""
    in_list = ", ".join(map(repr, sorted(values)))
    return expr(f"({expression}) IN ({in_list})") if values else lit(False)


def literal_rows(rows: Iterable[Sequence], column_types: Mapping[str, str]) -> Column:
    """Encode a small table as a single ``array<struct>`` constant, regardless of value count."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in column_types.items()
    )
    return from_json(lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"})
