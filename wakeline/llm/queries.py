"""Predefined queries over the ``documents``, ``labels`` and ``embeddings`` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
    zeroifnull,
)

from wakeline.llm.bpe import (
    ByteBpe,
    count_ids,
    read_rank_file,
    read_tokenizer_file,
    vocabulary_path,
)
from wakeline.llm.packing import tokenize_and_chunk, pack_chunks
from wakeline.llm.quality_classifier import QualityClassifier, fit_classifier
from wakeline.llm.quality_rules import apply_quality_rules
from wakeline.llm.secret_scan import PATTERNS, SecretScanner
from wakeline.llm.sharding import assign_shards
from wakeline.llm.simhash import group_near_duplicates
from wakeline.llm.suffix_dedup import remove_spans_as_bytes, find_repeats
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.top_k import search_top_k
from wakeline.operators.columns import with_columns_evaluated_once

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 0
MIN_QUALITY_SCORE = 0.3
N_FOLDS = 5
N_SHARDS = 40
N_NEIGHBOURS = 5
QUERY_SPACING = 50
RECORD_OVERHEAD_BYTES = 16


def read_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of every fiftieth vector, excluding itself."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search_top_k(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, N_NEIGHBOURS
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    counts = count_tokens(read_table(spark, tables_dir), _read_tokenizer())
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_rows")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_table(spark, tables_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of fixed-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    texts = read_table(spark, tables_dir).select("doc_id", "text")
    return with_columns_evaluated_once(
        texts, found=SecretScanner().spans("text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_chunks(
        build_sequence_chunks(read_table(spark, tables_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the text each document duplicates from earlier ones, and hash the remaining text."""
    text = col("document.text")
    spans = col("repeats")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return find_repeats(read_table(spark, tables_dir).select("doc_id", "text")).select(
        "document.doc_id",
        zeroifnull(octet_length(text)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans_as_bytes(text, spans), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a quality classifier, score every document, and flag those in the held-out fold."""
    documents = read_table(spark, tables_dir).select("doc_id", "text")
    classifier = fit_quality_classifier(
        documents, read_table(spark, tables_dir, "labels")
    )
    return with_columns_evaluated_once(
        documents, score=classifier.score("text")
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to forty shards balanced by byte size, keeping identical texts adjacent."""
    content = coalesce("text", lit("")).cast("binary")
    size = (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    output_cols = [
        "doc_id",
        size,
        crc32(content).alias("text_crc32"),
        lit("bytes").alias("law"),
    ]
    documents = read_table(spark, tables_dir)
    sharded = assign_shards(
        documents, N_SHARDS, size, content, col("doc_id"), output_cols
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return group_near_duplicates(read_table(spark, tables_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    bpe = read_rank_file(vocabulary_path(RANK_FILE))
    texts = read_table(spark, tables_dir).select("doc_id", "text")
    return with_columns_evaluated_once(texts, trip=bpe.round_trip("text")).select(
        "doc_id",
        count_ids("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Fit a classifier on the ``quality`` labels, excluding the held-out fold."""
    train_labels = labels.filter(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return fit_classifier(documents, train_labels)


def build_sequence_chunks(documents: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token ids and a checksum."""
    return tokenize_and_chunk(
        documents, _read_tokenizer(), SEQUENCE_TOKENS, EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _read_tokenizer() -> ByteBpe:
    return read_tokenizer_file(vocabulary_path(TOKENIZER_FILE))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
