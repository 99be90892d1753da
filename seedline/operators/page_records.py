"""Parse rating pages into typed rows.

Each page stays in a single row until it is validated. One missing cell shifts every subsequent
value, so a page is accepted or rejected as a whole. Parsing needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from seedline.domain import ALIAS_KEY, EFFICIENCY, POWER
from seedline.functions.arrays import slice_at_markers, chunk_tokens
from seedline.functions.numbers import parse_as
from seedline.functions.text import (
    name_after_rank,
    remove_markers,
    split_fields,
    split_once,
    remove_parentheses,
)
from seedline.operators.aliases import canonicalize, find_changed_targets
from seedline.operators.joins import lookup
from seedline.sources.batches import in_small_batches
from seedline.sources.html_text import BLOCK, CELL, FONT, LINK, SELECTORS, page_texts
from seedline.sources.tables import (
    CAPTURE_COLUMNS,
    EFFICIENCY_VALUES,
    PARENTHESIZED_COLUMNS,
    POWER_VALUES,
    RATINGS,
)

NO_RECORDS = "no_records"

# Field names for one team's cells and links on an efficiency page, in page order.
EFFICIENCY_CELLS = tuple(
    "eff_rank win_loss adj_em adj_o adj_d adj_t luck sos_em sos_o sos_d ncsos_em".split()
)
EFFICIENCY_LINKS = ("team", "conference")


@dataclass(frozen=True)
class PowerLayout:
    """Record layout of power pages for seasons up to ``last_season`` (None if still in use).

    A team's record has ``n_chunks`` text chunks. The first holds its rank and name, mixed with
    ``name_markers``. ``fields`` maps the 1-based number of each other parsed chunk to its field
    names; ``_`` marks a field that is required but discarded.
    """

    last_season: int | None
    selector: str
    n_chunks: int
    name_markers: tuple[str, ...]
    fields: dict[int, str]


# A token containing both markers starts a team's record.
RECORD_MARKERS = ("=", "&nbsp")
_RESULT_FIELDS = "_ wins losses sched sched_rank wins_t1 losses_t1 _ wins_t2 losses_t2"
POWER_LAYOUTS = (
    PowerLayout(
        last_season=2013,
        selector=BLOCK,
        n_chunks=6,
        name_markers=(*RECORD_MARKERS, "$", "*"),
        fields={
            2: "_ rating",
            3: f"{_RESULT_FIELDS} _",
            4: "_ predictor predictor_rank",
        },
    ),
    PowerLayout(
        last_season=2015,
        selector=FONT,
        n_chunks=8,
        name_markers=RECORD_MARKERS,
        fields={2: "_ rating", 3: _RESULT_FIELDS, 7: "_ predictor predictor_rank _"},
    ),
    PowerLayout(
        last_season=None,
        selector=FONT,
        n_chunks=8,
        name_markers=RECORD_MARKERS,
        fields={2: "_ rating", 3: _RESULT_FIELDS, 5: "_ predictor predictor_rank"},
    ),
)


def extract_texts(captures: DataFrame) -> DataFrame:
    """Return one row per capture and selector, with the matching text as ``tokens``."""
    selectors = lit(list(SELECTORS))
    texts = map_from_arrays(selectors, page_texts(col("html"), selectors))
    pages = in_small_batches(captures.select("page_id", "html"))
    return pages.select(
        "page_id", explode(texts).alias("selector", "tokens")
    ).withColumn("n_tokens", size("tokens").cast("bigint"))


def chunks_per_record() -> Column:
    """Return the expected number of chunks in a power record for the row's season."""
    return _select_by_layout(lambda layout: lit(layout.n_chunks))


def extract_power_chunks(captures: DataFrame) -> DataFrame:
    """Extract every team's raw, unvalidated chunks from each power capture into ``records``."""
    selector = _select_by_layout(lambda layout: lit(layout.selector))
    tokens = page_texts(col("html"), array(selector))[0]
    records = slice_at_markers(col("tokens"), chunks_per_record(), _is_record_start)
    pages = in_small_batches(captures.select(*CAPTURE_COLUMNS, "html"))
    return pages.withColumn("tokens", tokens).select(
        *CAPTURE_COLUMNS, records.alias("records")
    )


def parse_pages(captures: DataFrame, source: str) -> DataFrame:
    """Parse each capture of the source into one row with ``records`` and a rejection ``reason``.

    Each record is a struct of string fields. ``reason`` is null for a valid page. The HTML is sent
    to Python in small batches, unless the result is used as the right side of a join or union.
    """
    parse = {EFFICIENCY: _parse_efficiency, POWER: _parse_power}[source]
    return parse(in_small_batches(captures.filter(col("source") == source)))


def filter_rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the parsed pages to quarantine, with their rejection reasons."""
    return pages.filter(col("reason").isNotNull()).drop("records")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages to one row per record, with a 1-based ``record_no`` and string fields."""
    records = when(col("reason").isNull(), col("records"))
    passthrough_cols = [
        name for name in pages.columns if name not in ("records", "reason")
    ]
    return pages.select(
        *passthrough_cols, posexplode(records).alias("index", "record")
    ).select(
        *passthrough_cols,
        (col("index").cast("bigint") + 1).alias("record_no"),
        "record.*",
    )


def extract_typed_ratings(pages: DataFrame, source: str) -> DataFrame:
    """Extract typed records from valid pages, keeping the source's spelling of team names."""
    records = explode_page_records(pages)
    if source == EFFICIENCY:
        wins, losses = split_once(col("win_loss"), "-")
        dtypes, text_cols = EFFICIENCY_VALUES, {"wins": wins, "losses": losses}
    else:
        dtypes = POWER_VALUES
        text_cols = {
            name: remove_parentheses(col(name)) for name in PARENTHESIZED_COLUMNS
        }
    typed_cols = {
        name: parse_as(text_cols.get(name, col(name)), dtype)
        for name, dtype in dtypes.items()
    }
    return records.withColumns(typed_cols).drop("win_loss")


def rating_rows(pages: DataFrame, dictionary: DataFrame, source: str) -> DataFrame:
    """Convert valid pages to the source's rating table schema, with canonical team names."""
    return RATINGS[source].conform(
        canonicalize(extract_typed_ratings(pages, source), dictionary, source)
    )


def find_remapped_names(
    pages: DataFrame, before: DataFrame, after: DataFrame, source: str
) -> DataFrame:
    """Return each ``page_name`` the two dictionaries map differently, with each target ``name``.

    Only these records can make a name match under one dictionary and not under the other.
    """
    names = explode_page_records(pages).selectExpr(
        "league_id", "season", "source", "team AS alias_name"
    )
    changed_aliases = find_changed_targets(before, after).filter(
        col("source") == source
    )
    return lookup(names, changed_aliases, ALIAS_KEY, "inner").selectExpr(
        "league_id",
        "season",
        "source",
        "explode(targets) AS name",
        "alias_name AS page_name",
    )


def _parse_efficiency(captures: DataFrame) -> DataFrame:
    pages = captures.withColumn("texts", page_texts(col("html"), lit([CELL, LINK])))
    cells, links = col("cells"), col("links")
    records = zip_with(
        chunk_tokens(cells, len(EFFICIENCY_CELLS)),
        chunk_tokens(links, len(EFFICIENCY_LINKS)),
        lambda cell_values, link_values: struct(
            *(
                cell_values[index].alias(name)
                for index, name in enumerate(EFFICIENCY_CELLS)
            ),
            *(
                link_values[index].alias(name)
                for index, name in enumerate(EFFICIENCY_LINKS)
            ),
        ),
    )
    reason = (
        when(size(cells) < len(EFFICIENCY_CELLS), NO_RECORDS)
        .when(size(cells) % len(EFFICIENCY_CELLS) != 0, "cells_left_over")
        .when(size(links) % len(EFFICIENCY_LINKS) != 0, "link_left_over")
    )
    # Drop the single space between a team's link and its seed, the only cell text that is not data.
    return pages.withColumns(
        {"cells": array_remove(col("texts")[0], " "), "links": col("texts")[1]}
    ).select(*CAPTURE_COLUMNS, records.alias("records"), reason.alias("reason"))


def _parse_power(captures: DataFrame) -> DataFrame:
    records = _select_by_layout(
        lambda layout: transform(
            "records", lambda chunks: _parse_power_record(chunks, layout)
        )
    )
    reason = when(size("records") == 0, NO_RECORDS).otherwise(array_min("records.flaw"))
    return (
        extract_power_chunks(captures)
        .withColumn("records", records)
        .withColumn("reason", reason)
    )


def _parse_power_record(chunks: Column, layout: PowerLayout) -> Column:
    """Parse one team's chunks into named string fields, with any validation error in ``flaw``."""
    field_names = [spec.split() for spec in layout.fields.values()]
    positions = {
        name: (i, j)
        for i, chunk in enumerate(field_names)
        for j, name in enumerate(chunk)
    }

    def build_record(fields: Column) -> Column:
        error = when(size(chunks) < layout.n_chunks, "record_cut_short").when(
            transform(fields, size) != lit([len(chunk) for chunk in field_names]),
            "wrong_field_count",
        )
        return struct(
            name_after_rank(remove_markers(chunks[0], layout.name_markers)).alias(
                "team"
            ),
            *(
                get(fields[positions[name][0]], positions[name][1]).alias(name)
                for name in POWER_VALUES
            ),
            error.alias("flaw"),
        )

    fields = array(
        *(split_fields(get(chunks, chunk_no - 1)) for chunk_no in layout.fields)
    )
    # Passing the fields through a lambda splits each chunk once, rather than once per field.
    return transform(array(fields), build_record)[0]


def _is_record_start(token: Column) -> Column:
    first_marker, second_marker = RECORD_MARKERS
    return token.contains(first_marker) & token.contains(second_marker)


def _select_by_layout(value: Callable[[PowerLayout], Column]) -> Column:
    """Return ``value(layout)`` for the layout that applies to the row's season."""
    *earlier_layouts, latest_layout = POWER_LAYOUTS
    result = value(latest_layout)
    for layout in reversed(earlier_layouts):
        result = when(col("season") <= layout.last_season, value(layout)).otherwise(
            result
        )
    return result
