"""Audit archived pages: raw records, column type inference, validation and revisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    nth_value,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from seedline.domain import EFFICIENCY, PAGE_KEY, POWER, SOURCES
from seedline.functions.arrays import prevent_inlining
from seedline.functions.numbers import is_number, parse_as
from seedline.functions.text import split_fields
from seedline.operators.captures import (
    SEASONS,
    in_scope,
    is_successful_fetch,
    recency_key,
)
from seedline.operators.joins import lookup
from seedline.operators.page_records import (
    EFFICIENCY_CELLS,
    NO_RECORDS,
    chunks_per_record,
    explode_page_records,
    parse_pages,
    extract_power_chunks,
    extract_typed_ratings,
)
from seedline.sources.batches import in_small_batches
from seedline.sources.scratch import materialize

# Ordered from narrowest to widest. A column takes the widest type among its values.
_COLUMN_TYPES = ["bigint", "double", "string"]


def extract_raw_power_records(captures: DataFrame) -> DataFrame:
    """Extract raw records and per-chunk field counts from successfully fetched power captures."""
    pages = extract_power_chunks(
        captures.filter((col("source") == POWER) & is_successful_fetch())
    )
    field_counts = transform(
        "chunks", lambda chunk: size(split_fields(chunk)).cast("string")
    )
    return (
        pages.select(
            "page_id", "season", prevent_inlining(col("records")).alias("records")
        )
        .select("page_id", "season", posexplode("records").alias("index", "chunks"))
        .select(
            "page_id",
            (col("index").cast("bigint") + 1).alias("record_no"),
            "chunks",
            (size("chunks") == chunks_per_record()).alias("complete"),
            array_join(field_counts, "-").alias("field_counts"),
        )
    )


def infer_column_types(efficiency_pages: DataFrame) -> DataFrame:
    """Infer each field's type per valid page and across the page's league and season.

    A column is numeric only if every value is, so a single ``N/A`` makes it a string.
    """
    value = col("value")
    type_idx = (
        when(parse_as(value, "bigint").isNotNull(), 0)
        .when(is_number(value), 1)
        .otherwise(2)
    )
    by_page = materialize(
        explode_page_records(efficiency_pages)
        .unpivot(
            ["page_id", "league_id", "season"], list(EFFICIENCY_CELLS), "field", "value"
        )
        .withColumn("width", when(value.isNotNull(), type_idx))
        .groupBy("page_id", "league_id", "season", "field")
        .agg(
            count("width").alias("n_values"),
            count_if(col("width") == _COLUMN_TYPES.index("string")).alias(
                "n_not_numeric"
            ),
            F.max("width").alias("page_width"),
        )
    )
    season_key = ["league_id", "season", "field"]
    by_season = by_page.groupBy(*season_key).agg(
        F.max("page_width").alias("season_width")
    )
    return lookup(by_page, by_season, season_key).select(
        "page_id",
        "field",
        "n_values",
        "n_not_numeric",
        get(lit(_COLUMN_TYPES), "page_width").alias("page_type"),
        get(lit(_COLUMN_TYPES), "season_width").alias("season_type"),
    )


def validate_captures(
    captures: DataFrame, seasons: Sequence[int] = SEASONS
) -> DataFrame:
    """Validate every capture and find an older valid fallback for each invalid current one."""
    id_cols = ["page_id", *PAGE_KEY, "fetched_at"]
    reason = col("reason")
    status = when(reason.isNull(), "ok").when(reason == NO_RECORDS, reason)
    n_rows = when(reason.isNull(), size("records")).otherwise(0)
    results = captures.filter(
        col("source").isin(*SOURCES) & ~is_successful_fetch()
    ).select(*id_cols, lit("fetch_failed").alias("verdict"), lit(0).alias("n_rows"))
    for source in SOURCES:
        pages = parse_pages(captures.filter(is_successful_fetch()), source)
        results = results.union(
            pages.select(*id_cols, status.otherwise("bad_shape"), n_rows)
        )
    # A union inherits the batch size of its first input, which does no parsing here.
    results = materialize(in_small_batches(results))

    def latest_page_id(condition: Column) -> Column:
        return max_by("page_id", when(condition, recency_key()))

    is_valid = col("verdict") == "ok"
    is_importable = in_scope(SOURCES, seasons) & (col("verdict") != "fetch_failed")
    latest_ids = results.groupBy(*PAGE_KEY).agg(
        latest_page_id(is_importable).alias("current_id"),
        latest_page_id(is_valid).alias("sound_id"),
    )
    is_current = col("page_id").eqNullSafe(col("current_id"))
    return lookup(results, latest_ids, PAGE_KEY).select(
        "page_id",
        "source",
        "verdict",
        col("n_rows").cast("bigint"),
        is_current.alias("is_current"),
        when(is_current & ~is_valid, col("sound_id")).alias("fallback_page_id"),
    )


def find_efficiency_revisions(captures: DataFrame) -> DataFrame:
    """Find teams whose rank or margin differs between the two latest valid captures of a page."""
    fetched = captures.filter(
        (col("source") == EFFICIENCY) & (col("http_status") == 200)
    )
    refetched = fetched.groupBy(*PAGE_KEY).count().filter(col("count") > 1)
    candidates = lookup(
        fetched.filter(is_successful_fetch()), refetched, PAGE_KEY, "semi"
    )
    pages = materialize(parse_pages(candidates, EFFICIENCY))

    recency_window = Window.partitionBy(*PAGE_KEY).orderBy(recency_key().desc())
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_two_pages = (
        pages.filter(col("reason").isNull())
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= 2)
        .withColumns(
            {
                "new_page_id": nth_value("page_id", 1).over(unbounded_window),
                "old_page_id": nth_value("page_id", 2).over(unbounded_window),
            }
        )
        .filter(col("old_page_id").isNotNull())
    )

    def get_metrics(version: str) -> Column:
        record_no = when(col("page_id") == col(f"{version}_page_id"), col("record_no"))
        return max_by(struct("eff_rank", "adj_em"), record_no).alias(version)

    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        extract_typed_ratings(latest_two_pages, EFFICIENCY)
        .filter(col("team").isNotNull())
        .groupBy("new_page_id", col("team").alias("name"), "old_page_id")
        .agg(get_metrics("old"), get_metrics("new"))
        .filter(~old.eqNullSafe(new))
        .select(
            "new_page_id",
            "name",
            "old_page_id",
            outcome.alias("outcome"),
            old["eff_rank"].alias("old_rank"),
            new["eff_rank"].alias("new_rank"),
            old["adj_em"].alias("old_adj_em"),
            new["adj_em"].alias("new_adj_em"),
        )
    )
