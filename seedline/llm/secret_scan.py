"""Detect credentials in text and link their parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
always reported. A weak match, such as a username or a random-looking string, is reported only if a
complementary part is nearby in the same scope: a paragraph or a section of a config file.

The text is read once. Only match offsets are shuffled, never the matched values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from seedline.llm.documents import doc_id, text_or_empty
from seedline.sources.scratch import save_step

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_MATCH_DISTANCE = 300


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule for one credential part. A rule's matches are leftmost and non-overlapping.

    If ``least_value`` is set, a match whose second capture group is shorter than that is weak.
    """

    name: str
    role: str | None
    pattern: str
    strong: bool = False
    least_value: int = 0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""[^\s"',;]+"""
_BASE64 = "[A-Za-z0-9+/]"

# Findings with the same start offset are listed in this order.
DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        least_value=6,
    ),
    DetectionRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    DetectionRule("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    DetectionRule(
        "random_key",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32,88}}+(?!{_BASE64}))"
        rf"(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])(?={_BASE64}*[0-9]){_BASE64}+={{0,2}}",
    ),
    DetectionRule(
        "passphrase",
        SECRET,
        rf"(?i)p(?<![a-z]p)(?:assphrase|ass|wd|in){_ASSIGNMENT}{_VALUE}",
    ),
    DetectionRule("url_login", SECRET, r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)"),
    DetectionRule("session_access", IDENTIFIER, r"ASIA[A-Z0-9]{16,}"),
    DetectionRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|account|key)_?id){_ASSIGNMENT}{_VALUE}",
    ),
    DetectionRule(
        "url", ENDPOINT, r"""(?i)(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_VALUE}",
    ),
    DetectionRule("socket", ENDPOINT, r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}"),
)
# A blank line, or the newline before a section header like "[profile]".
_SCOPE_BREAK = DetectionRule(
    "scope_break", None, r"\n(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)"
)


def find_secrets(docs: DataFrame, reach: int = MAX_MATCH_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start offset and rule order.

    A finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``strong`` flag,
    and ``linked_to``, the roles of complementary parts at most ``reach`` code points away. An
    assignment of a short value has the kind ``short_assign``. Text with no findings, including
    null text, gets an empty list.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    scanned = save_step(_scan(docs))
    matches = save_step(_explode_matches(scanned))
    linked_to = coalesce("linked_to", array().cast("array<string>")).alias("linked_to")
    finding = struct("start", "kind_no", "end", "kind", "strong", linked_to)
    findings = (
        matches.join(_links(matches, reach), ["row_no", "kind_no", "start"], "left")
        .filter("strong OR linked_to IS NOT NULL")
        .groupBy("row_no")
        .agg(sort_array(collect_list(finding)).alias("findings"))
        .withColumn(
            "findings", transform("findings", lambda x: x.dropFields("kind_no"))
        )
    )
    return (
        scanned.select("row_no", "doc_id")
        .join(findings, "row_no", "left")
        .select("doc_id", coalesce("findings", array()).alias("findings"))
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Compute the length of each match and of the preceding gap, per row and rule."""
    primary_rules = [
        rule for rule in DETECTION_RULES if rule.strong or rule.role == SECRET
    ]
    # The remaining rules only matter near a secret, and few documents contain one.
    has_secret = (
        size(concat(*(rule.name for rule in DETECTION_RULES if rule.role == SECRET)))
        > 0
    )
    context_rules = [
        rule for rule in (*DETECTION_RULES, _SCOPE_BREAK) if rule not in primary_rules
    ]
    return (
        docs.select(doc_id(), text_or_empty())
        .withColumns({rule.name: _extract_matches(rule) for rule in primary_rules})
        .withColumns(
            {
                rule.name: when(has_secret, _extract_matches(rule))
                for rule in context_rules
            }
        )
        .select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            *(
                _measure_matches(rule).alias(rule.name)
                for rule in primary_rules + context_rules
            ),
        )
    )


def _extract_matches(rule: DetectionRule) -> Column:
    return regexp_extract_all("text", lit(rule.pattern), 0)


def _measure_matches(rule: DetectionRule) -> Column:
    def measure(gap: Column, match: Column) -> Column:
        is_short = lit(False)
        if rule.least_value:
            is_short = length(regexp_extract(match, rule.pattern, 2)) < rule.least_value
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            is_short.alias("short"),
        )

    n_matches = size(rule.name)
    gaps = F.slice(split("text", rule.pattern), 1, n_matches)
    return when(n_matches > 0, zip_with(gaps, rule.name, measure))


def _explode_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match, with its offsets and scope number."""
    rule_structs = (
        struct(
            lit(rule_index).alias("kind_no"),
            lit(rule.name).alias("kind"),
            lit(rule.role).cast("string").alias("role"),
            lit(rule.strong).alias("strong"),
            col(rule.name).alias("matches"),
        )
        for rule_index, rule in enumerate((*DETECTION_RULES, _SCOPE_BREAK))
    )
    rule_window = Window.partitionBy("row_no", "kind_no").orderBy("match_no")
    doc_window = Window.partitionBy("row_no").orderBy("start")
    match = col("match")
    return (
        scanned.select("row_no", inline(array(*rule_structs)))
        .select("*", posexplode("matches").alias("match_no", "match"))
        .drop("matches")
        .repartition("row_no")
        .withColumn("end", F.sum(match["gap"] + match["length"]).over(rule_window))
        .withColumn("start", col("end") - match["length"])
        .withColumns(
            {
                "scope": count_if(isnull("role")).over(doc_window),
                "kind": concat_ws("_", when(match["short"], "short"), "kind"),
                "strong": col("strong") & ~match["short"],
            }
        )
        .filter("role IS NOT NULL")
        .drop("match_no", "match")
    )


def _links(matches: DataFrame, reach: int) -> DataFrame:
    """Find each match's complementary roles within ``reach`` in its scope, using an interval join.

    Each scope is split into bins, and the matches of one role that overlap a bin are aggregated to
    a bounding interval. A match's search range is wider than a bin, so it overlaps that interval
    only if it overlaps one of those matches. Each match therefore joins a few rows rather than
    every neighbour, regardless of match density.
    """

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / reach), floor(high / reach)))

    low = col("start") - reach
    high = col("end") + reach
    bounds = (
        matches.withColumn("cell", explode_bins(col("start"), col("end")))
        .groupBy("row_no", "scope", "cell", col("role").alias("partner"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    is_complementary = (col("role") == SECRET) != (col("partner") == SECRET)
    return (
        matches.withColumn("cell", explode_bins(low, high))
        .join(bounds, ["row_no", "scope", "cell"])
        .filter(
            is_complementary & (col("first_start") <= high) & (col("last_end") >= low)
        )
        .groupBy("row_no", "kind_no", "start")
        .agg(sort_array(collect_set("partner")).alias("linked_to"))
    )
