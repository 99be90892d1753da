"""Reconstruct conversation threads from messages that quote one another, as in email and forums.

A quoted line starts with one ``>`` per nesting level. The passage at each level is normalised and
hashed sentence by sentence, so it still matches after being shortened or rewrapped.
Joining on those hashes finds each quote's latest source message, which gives the reply links.
No step needs a whole conversation in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    floor,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from seedline.llm.documents import text_or_empty
from seedline.operators.graph import follow_chains
from seedline.operators.joins import lookup
from seedline.operators.ranking import with_row_number
from seedline.sources.scratch import save_step

MAX_MESSAGES_PER_CHAT = 200

# Each pattern first matches fenced code as group 1, so that any ">" inside it is skipped.
_OUTSIDE_CODE = r"(?md)(^```(?s:.*?)^```)|"
_QUOTED_LINE = _OUTSIDE_CODE + r"^([ \t]*>.*)\n?"
# The attribution line that email clients insert before a quote, in four languages.
_ATTRIBUTION_PHRASE = ".*(?:wrote|writes|a écrit|escribió) ?|(?=.*schrieb).*"
_ATTRIBUTION = (
    _OUTSIDE_CODE + rf"^(?=[^:\n]*+:)(?:{_ATTRIBUTION_PHRASE}):\s*\n(?=[ \t]*>)"
)
_SENTENCE_ENDS = ".!?。！？"
_IGNORED = rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_ENDS}]"


def link_replies(messages: DataFrame) -> DataFrame:
    """Order messages (``turn``, ``role``, ``text``) into reply threads within each ``conv_id``.

    Each quoted sentence is matched to the latest earlier message that contains it unquoted. The
    reply target is the source sharing the most sentences at the outermost level that has a match;
    ties go to the later message. A reply is returned with its quotes stripped, the target's turn as
    ``reply_to``, its ``depth`` below the root of its ``thread``, its maximum ``quote_level``, and
    its zero-based ``position``, ordered by thread, depth and turn. Quoted lines at levels with no
    match are kept in ``unmatched_quotes``.

    A message with no matched quotes starts a thread and keeps its full text. Null text is treated
    as empty, null turns sort last, and null IDs form one conversation. Duplicate rows and turns are
    all retained, ordered by content hash.
    """
    parsed = save_step(_parse_messages(messages))
    replies = save_step(_resolve_reply_targets(parsed))
    chains = follow_chains(replies.drop("matched"), ["conv"])
    chains = chains.selectExpr("conv", "node", "target AS root", "hops")
    join_keys = ["conv", "node"]
    threaded = (
        parsed.select(*join_keys)
        .join(replies, join_keys, "left")
        .join(chains, join_keys, "left")
    )
    threaded = threaded.withColumns(
        {"root": coalesce("root", "node"), "hops": zeroifnull("hops")}
    )
    ordered = with_row_number(threaded, ["conv"], ["root", "hops", "node"], "number")
    is_reply = col("target").isNotNull()
    body = _strip_attributions()
    lines = _extract_quoted_lines(body)
    unmatched = F.filter(lines, lambda line: ~array_contains("matched", line["level"]))
    has_unmatched = array_size("matched") < size("levels")
    return ordered.join(parsed, join_keys).select(
        "conv.conv_id",
        (col("number") - 1).alias("position"),
        "node.turn",
        "role",
        when(is_reply, _strip_quoted_lines(body)).otherwise(col("text")).alias("text"),
        col("target.turn").alias("reply_to"),
        col("root.turn").alias("thread"),
        col("hops").alias("depth"),
        zeroifnull(array_max("levels")).cast("long").alias("quote_level"),
        when(has_unmatched, unmatched["text"])
        .otherwise(array())
        .alias("unmatched_quotes"),
    )


def build_chats(
    linked: DataFrame, max_messages: int = MAX_MESSAGES_PER_CHAT
) -> DataFrame:
    """Collect each conversation's ordered ``messages`` into a row; split long ones into parts."""
    message = struct(
        "position", *(c for c in linked.columns if c not in ("conv_id", "position"))
    )
    part = floor(col("position") / max_messages).alias("part")
    return linked.groupBy("conv_id", part).agg(
        sort_array(collect_list(message)).alias("messages")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Hash each message's unquoted sentences (``says``) and its ``quotes`` at each of ``levels``.

    ``node`` uniquely identifies a message and sorts chronologically.
    """

    def hash_passage(level: Column) -> Column:
        lines = F.filter("lines", lambda line: line["level"] == level)["text"]
        return struct(
            level.alias("level"),
            _hash_sentences(array_join(lines, "\n")).alias("units"),
        )

    node = struct(
        isnull("turn").alias("undated"),
        "turn",
        xxhash64("role", "text").alias("content"),
        monotonically_increasing_id().alias("row_no"),
    )
    return (
        messages.select(
            struct("conv_id").alias("conv"), node.alias("node"), "role", text_or_empty()
        )
        .withColumn("body", _strip_attributions())
        .withColumn("lines", _extract_quoted_lines(col("body")))
        .withColumn("levels", array_distinct("lines.level"))
        .withColumn("says", _hash_sentences(_strip_quoted_lines(col("body"))))
        .withColumn("quotes", transform("levels", hash_passage))
        .drop("body", "lines")
    )


def _strip_attributions() -> Column:
    return regexp_replace("text", _ATTRIBUTION, "$1")


def _extract_quoted_lines(body: Column) -> Column:
    def with_level(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, r"^[ \t>]*", 0), lit(">"))
        return struct(level.alias("level"), line.alias("text"))

    lines = array_remove(regexp_extract_all(body, lit(_QUOTED_LINE), 2), "")
    return transform(lines, with_level)


def _strip_quoted_lines(body: Column) -> Column:
    return btrim(regexp_replace(body, _QUOTED_LINE, "$1"), lit("\r\n"))


def _hash_sentences(text: Column) -> Column:
    """Hash each distinct sentence together with ``conv``, ignoring case, spaces and punctuation.

    A line break may or may not end a sentence, so the text is split both ways.
    """

    def split_sentences(normalised: Column) -> Column:
        unwrapped = replace(replace(normalised, lit("\n\n"), lit(".")), lit("\n"))
        return split(concat_ws(".", normalised, unwrapped), f"[\n{_SENTENCE_ENDS}]")

    # Passing the normalised text through a lambda evaluates it once, rather than once per use.
    normalised = array(regexp_replace(lower(replace(text, lit(" "))), _IGNORED, ""))
    return transform(
        array_remove(array_distinct(transform(normalised, split_sentences)[0]), ""),
        lambda sentence: xxhash64("conv", sentence),
    )


def _resolve_reply_targets(parsed: DataFrame) -> DataFrame:
    """Return the ``target`` that each ``node`` replies to and its ``matched`` quote levels."""
    unquoted = parsed.select("node", explode("says").alias("unit"))
    passages = parsed.select("conv", "node", inline("quotes"))
    quoted = passages.select("node", "level", explode("units").alias("unit"))
    sources = parsed.select(col("node").alias("target"), "says")
    rank_key = struct(-col("level"), size(array_intersect("units", "says")), "target")
    return (
        lookup(_find_quote_sources(quoted, unquoted), sources, ["target"])
        .join(passages, ["node", "level"])
        .groupBy("conv", "node")
        .agg(
            F.max(rank_key)["target"].alias("target"),
            collect_set("level").alias("matched"),
        )
    )


def _find_quote_sources(quoted: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Find each quoted sentence's latest earlier source (``target``) per ``node`` and ``level``."""
    spans = unquoted.groupBy("unit").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    # Only sentences that appear unquoted both before and after the quote need the as-of join.
    is_resolved = col("last") < col("node")
    matches = save_step(
        lookup(quoted, spans, ["unit"], "inner")
        .filter("first < node")
        .select(
            "node",
            "level",
            when(is_resolved, col("last")),
            when(~is_resolved, col("unit")),
        )
        .toDF("node", "level", "target", "unit")
        .distinct()
    )
    unresolved = matches.filter("target IS NULL").drop("target")
    matches = matches.filter("target IS NOT NULL").drop("unit")
    if unresolved.isEmpty():
        return matches
    sources = unquoted.join(unresolved.select("unit").distinct(), "unit")
    sources = sources.withColumn("sayer", col("node"))
    events = unresolved.unionByName(sources, allowMissingColumns=True)
    return matches.union(_as_of_join(events).select(*matches.columns)).distinct()


def _as_of_join(events: DataFrame) -> DataFrame:
    """Return quote rows (null ``sayer``) with their sentence's latest earlier source as ``target``.

    Range partitioning spreads a very frequent sentence across many tasks. The latest source from
    the preceding partitions is then carried forward into each partition.
    """
    order_cols = ["node", "sayer"]
    partition_cols = ["unit", "range"]
    partitioned = save_step(
        events.orderBy("unit", *order_cols).withColumn("range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy("unit")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_maxima = partitioned.groupBy(*partition_cols).agg(
        F.max("sayer").alias("sayer")
    )
    carried_forward = partition_maxima.select(
        *partition_cols, F.max("sayer").over(preceding_window).alias("carried")
    )
    running_max = F.max("sayer").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return (
        partitioned.join(carried_forward, partition_cols)
        .withColumn("target", coalesce(running_max, "carried"))
        .filter("sayer IS NULL")
    )
