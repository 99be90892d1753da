"""Jobs that run the operators on a directory of tables and return one compact row per result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    sort_array,
    substring,
    transform,
)

from seedline.llm import exact_dedup
from seedline.llm.batching import in_small_batches
from seedline.llm.byte_pairs import BytePairCodec
from seedline.llm.decontamination import find_contamination
from seedline.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from seedline.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from seedline.llm.main_text import extract_main_text, train_block_labeller
from seedline.llm.manifest import audit_corpus, build_manifest, find_coverage_errors
from seedline.llm.packing import pack_sequences
from seedline.llm.quotations import build_chats, link_replies
from seedline.llm.secret_scan import DETECTION_RULES, find_secrets
from seedline.llm.spelling import group_variants, extract_word_occurrences
from seedline.llm.substring_dedup import remove_duplicate_substrings
from seedline.llm.toxicity import score_toxicity, train_toxicity_model
from seedline.sources.inputs import repartition_scan
from seedline.sources.scratch import owns_scratch

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


@owns_scratch
def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per packed piece."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    return build_packed_pieces(docs, tokenizer_file).drop("ids")


@owns_scratch
def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document.

    ``spans`` lists all findings as kind:start:end; ``base_sha256`` hashes the high-confidence ones.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(predicate) -> Column:
        return size(F.filter("findings", predicate)).cast("long")

    def count_kind(name: str) -> Column:
        return count_findings(lambda f: f["kind"] == name).alias(f"n_{name}")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_kind(rule.name) for rule in DETECTION_RULES if rule.strong),
        sha2(format_spans(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        count_findings(lambda f: size(f["linked_to"]) > 0).alias("n_linked"),
    )


@owns_scratch
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    digest = sha2(exact_dedup.content(), 256).alias("text_sha256")
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), digest
    )


@owns_scratch
def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words, percent))


@owns_scratch
def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(repartition_scan(pages), train_block_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


@owns_scratch
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    is_holdout = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


@owns_scratch
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        repartition_scan(docs), train_corpus_language_model(docs)
    ).select(
        "doc_id",
        _language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


@owns_scratch
def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarize the result for each document."""
    return remove_duplicate_substrings(
        repartition_scan(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


@owns_scratch
def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link replies to the messages they quote and return each conversation in reply order."""
    return build_chats(link_replies(read_table(spark, data_dir, "conversations")))


@owns_scratch
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


@owns_scratch
def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and hash both results."""
    codec = BytePairCodec(
        spark, tokenizer_file or _tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    docs = in_small_batches(read_table(spark, data_dir, "documents"))
    return codec.encode(repartition_scan(docs)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
        col("n_leaves").cast("long"),
    )


@owns_scratch
def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus's Merkle root and an inclusion proof for each document."""
    return build_manifest(read_table(spark, data_dir, "documents"))


@owns_scratch
def manifest_audit(
    spark: SparkSession, data_dir: str, *, manifest: str, root: str
) -> DataFrame:
    """Report altered, missing or unlisted documents against a saved manifest and Merkle root."""
    docs = read_table(spark, data_dir, "documents")
    return audit_corpus(docs, spark.read.parquet(manifest), root)


def manifest_coverage(spark: SparkSession, data_dir: str, *, root: str) -> DataFrame:
    """Report Merkle leaves that are missing or duplicated in the manifest saved at ``data_dir``."""
    return find_coverage_errors(spark.read.parquet(data_dir), root)


@owns_scratch
def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus's words under more frequent words at an edit distance of one."""
    return group_variants(
        extract_word_occurrences(
            repartition_scan(read_table(spark, data_dir, "documents"))
        )
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or directory), inferring its schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_packed_pieces(
    docs: DataFrame, tokenizer_file: str | None = None, **options
) -> DataFrame:
    """Return one row per piece of the packed sequences, with its token ``ids`` and their CRC32."""
    tokenizer_file = tokenizer_file or _tokenizer_path(PACKING_TOKENIZER)

    def with_token_ids(piece: Column) -> Column:
        start = (4 * piece["offset"] + 1).cast("int")
        length = (4 * piece["length"]).cast("int")
        return piece.withField("ids", substring("ids", start, length))

    pieces = pack_sequences(docs, tokenizer_file, **options).select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        *"doc_id start length ids_crc32 doc_tokens sequence_id offset queue ids".split()
    )


def train_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language ID model on the documents' labels, holding out a third for testing."""
    return train_language_model(docs.filter(~_language_holdout()))


def _tokenizer_path(name: str) -> str:
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise ValueError(f"name a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE}")
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def _language_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by CRC32 of the id, so other tools can reproduce the split.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
