"""Quality rules: two fixed thresholds, plus robust outlier detection per language and source.

Everything here is Spark SQL; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.frames import store
from wakeline.llm.robust_distance import chi_square_quantile, with_robust_distance
from wakeline.operators.columns import with_columns_evaluated_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
FALSE_POSITIVE_RATE = 1e-6

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Each feature has a variance-stabilizing SQL expression and a minimum standard deviation, which
# applies even if a group has zero variance. Duplicate lines are divided by distinct lines: as a
# fraction of all lines they stay below 1, too close to typical values to ever reject a text.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / n_words)", 0.07),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.07),
    "dup_lines": ("n_dup_lines / (n_lines - n_dup_lines)", 0.20),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}


def apply_quality_rules(
    documents: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return ``compute_text_statistics`` columns plus ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 20 words, or over 30% of its words are in
    repeated 8-grams. The rest are compared with the minimum covariance determinant (MCD) estimate
    for their ``lang`` and ``source``, and are kept unless their squared Mahalanobis ``distance``
    exceeds the chi-square threshold for ``false_positive_rate``, which assumes normality. A small
    source falls back to its language's estimate, and a small language to the global estimate.

    Returns one row per input row, including duplicates and null ids, and ignores other columns.
    Null or empty text fails the base rules. A null language or source forms its own group.
    """
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    stats_df = store(compute_text_statistics(documents)).withColumn(
        "base_failed", base_failed
    )
    features_df = stats_df.withColumns(
        {name: when(~base_failed, F.expr(expr)) for name, (expr, _) in FEATURES.items()}
    )
    min_stddevs = {name: min_stddev for name, (_, min_stddev) in FEATURES.items()}
    threshold = chi_square_quantile(1 - false_positive_rate, len(FEATURES))
    return (
        with_robust_distance(features_df, ["lang", "source"], min_stddevs)
        .withColumn("kept", ~base_failed & (col("distance") <= threshold))
        .drop(*FEATURES)
    )


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over each full text (zero for null text).

    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any 8-gram that occurs more than once in the text.
    """
    texts_df = documents.select("doc_id", "lang", "source", "text").fillna({"text": ""})
    parsed_df = with_columns_evaluated_once(
        texts_df,
        words=regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, windows=_sorted_windows(col("words"))
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df, repeated=_find_repeated_window_starts(col("windows"))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeated")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }
    return parsed_df.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _sorted_windows(words: Column) -> Column:
    """Return the sorted sliding word windows, or null if their hashes show no duplicates."""
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        window_text = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(window_text.alias("words"), start.alias("start"))

    has_duplicate_hash = when(n_windows > 1, size(array_distinct(hashes)) < n_windows)
    return when(has_duplicate_hash, sort_array(transform(starts, build_window)))


def _find_repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, idx: Column) -> Column:
        return window["words"].isin(
            *(get(windows, idx + offset)["words"] for offset in (-1, 1))
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""
    new_word_counts = transform(
        starts,
        lambda start, idx: least(start - get(starts, idx - 1), lit(REPEAT_WINDOW)),
    )
    return zeroifnull(aggregate(new_word_counts, lit(0), lambda acc, n: acc + n))
