"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from wakeline.llm import queries
from wakeline.llm.frames import store
from wakeline.llm.packing import pack_chunks
from wakeline.llm.secret_scan import SecretScanner
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.suffix_dedup import find_repeats, remove_spans_as_text
from wakeline.operators.columns import with_columns_evaluated_once
from wakeline.scratch import scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents scoring below 0.3.

    Scores depend only on the text, with null treated as empty. Without labels, all rows are kept.
    """
    classifier = queries.fit_quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score("text") >= queries.MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id in each group (nulls last).

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that also occur under a lower id, and drop documents left empty.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows get the same edits.
    """
    deduped_text = remove_spans_as_text(col("document.text"), col("repeats"))
    df = with_columns_evaluated_once(find_repeats(docs), kept=deduped_text).filter(
        "size(repeats) = 0 OR kept != ''"
    )
    return _replace_text(df, col("kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text. No rows are dropped, and null texts remain null."""
    df = docs.select(struct("*").alias("document"))
    df = with_columns_evaluated_once(df, masked=SecretScanner().redact("document.text"))
    return _replace_text(df, col("masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence.

    Duplicate and null-id rows are packed too. A null or empty text yields only the end token.
    """
    packed = pack_chunks(queries.build_sequence_chunks(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Once a stage's output is written, its scratch tables and the previous output are deleted, so
    only the final output remains. The ``documents`` table is never modified.
    """
    return _run_first_stages(spark, sf_dir, len(STAGES))


def _run_first_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages, writing each output to its consumer's scratch scope."""
    if n_stages == 0:
        return queries.read_table(spark, sf_dir)
    name, stage = STAGES[n_stages - 1]
    output_path = scratch_path(spark, name)
    with scratch_scope(spark):
        docs = _run_first_stages(spark, sf_dir, n_stages - 1)
        return store(stage(spark, docs, sf_dir), output_path)


def _replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct with new text, updating ``n_chars`` if the text changed."""
    document = col("document").withField("text", text)
    if "n_chars" in df.schema["document"].dataType.names:
        n_chars = when(text != col("document.text"), length(text))
        document = document.withField("n_chars", coalesce(n_chars, "document.n_chars"))
    return df.select(document.alias("document")).select("document.*")
