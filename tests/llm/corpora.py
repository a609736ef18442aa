"""Small test corpora. All words, credentials and corrupted texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import length, lit

from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key origin score ids fingerprint document repeats kept distance words group shard slot"
    " count copy identity key size start masked length"
).split()

_SYLLABLES = "an ble de er fi ga hu in jo ka lé mo nu or pe ri st th ul ve".split()


def prose(seed, n_words=120):
    """Generate sentences and lines of random synthetic words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        is_sentence_start = not words or "." in words[-1]
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])
        words.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(words).strip()


def junk(seed, n_words=120):
    """Generate low-quality text with excessive symbols, separators or uppercase."""
    words = prose(seed, n_words).split()
    return ["### ".join(words), " | ".join(words), "!! ".join(words).upper()][seed % 3]


def make_edge_case_rows():
    """Build (id, text) rows with nulls, blanks, duplicates, rare characters and very long texts."""
    duplicate_text = prose(1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "TWO Wörds"),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, prose(2)),
        (-7, duplicate_text.upper()),
        (None, duplicate_text),
        (None, prose(3)),
        (None, None),
        (8, "it's  'tis we'll\n\n x y z \x00 漢字😀 1234 <|endoftext|>'d  "),
        (9, prose(4, 30_000)),
        (10, "on" * 20_000),
        (2**62, "again and " * 3000),
    ]


def create_documents_df(spark, rows):
    """Create a 3-partition DataFrame from (id, text, ...) rows, plus conflicting column names."""
    df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    ).repartition(3)


def count_row_occurrences(df, *columns):
    """Count the occurrences of each distinct row over the selected columns."""
    return Counter(map(tuple, df.select(*columns).collect()))
