"""Tests for exact text statistics and outlier-robust distance estimates."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm import by_hand
from tests.llm.corpora import (
    create_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    count_row_occurrences,
)
from wakeline.llm.quality_rules import apply_quality_rules
from wakeline.llm.robust_distance import chi_square_quantile, with_robust_distance

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPETITIVE_ROWS = [
    (20, "a b c d e f g h x a b c d e f g h y a b c d e f g"),
    (21, "a " * 8),
    (22, "a " * 9),
    (23, "one\n\n \none\n \none \none\n<#>"),
]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + REPETITIVE_ROWS, []], ids=["odd", "empty"]
)
def test_statistics_and_quality_flags_match_reference(spark, rows):
    expected = Counter()
    for doc_id, text in rows:
        n_words, *_, n_repeated = counts = by_hand.text_statistics(text)
        expected[doc_id, *counts, n_words < 20 or 100 * n_repeated > 30 * n_words] += 1
    result_df = apply_quality_rules(create_documents_df(spark, rows))
    assert (
        count_row_occurrences(result_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_outliers_using_per_source_baselines(spark, capsys):
    rows = [(n, prose(n), "en", "books") for n in range(150)]
    rows += [(200 + n, prose(0), "en", "books") for n in range(150)]
    rows += [(400 + n, junk(3 * n + 1), None, "tables") for n in range(55)]
    rows += [(500, prose(500), "en", "tiny"), (501, prose(501), "rare", None)]
    outlier_rows = [(-n, junk(n), "en", "books") for n in range(1, 25)] + [
        (-99, junk(0), "en", "tiny")
    ]
    result_df = apply_quality_rules(create_documents_df(spark, rows + outlier_rows))
    assert count_row_occurrences(result_df.filter("NOT kept"), "doc_id") == Counter(
        row[:1] for row in outlier_rows
    )
    result_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def make_text_with_duplicate_lines(seed, n_duplicates):
    """Build synthetic text from 20 distinct lines shuffled with duplicates of the 10 short ones."""
    rng = np.random.default_rng(seed)
    words = prose(seed).split()
    short_lines = [" ".join(words[offset : offset + 2]) for offset in range(0, 20, 2)]
    long_lines = [
        " ".join(words[offset : offset + 10]) for offset in range(20, 120, 10)
    ]
    return "\n".join(
        rng.permutation(
            [*short_lines, *long_lines, *rng.choice(short_lines, n_duplicates)]
        )
    )


def test_rejects_only_documents_with_mostly_duplicate_lines(spark):
    rows = [
        (n, make_text_with_duplicate_lines(n, 0), "en", "books") for n in range(100)
    ]
    rows += [
        (100 + n, make_text_with_duplicate_lines(100 + n, n), "en", "books")
        for n in (1, 5, 10)
    ]
    rows += [
        (200 + n, make_text_with_duplicate_lines(200 + n, n % 5), "en", "forum")
        for n in range(100)
    ]
    outlier_rows = [
        (-n, make_text_with_duplicate_lines(n, n), "en", "books") for n in (30, 40, 60)
    ]
    outlier_rows += [
        (-n, make_text_with_duplicate_lines(n, n), "en", "forum") for n in (35, 45, 65)
    ]
    result_df = apply_quality_rules(create_documents_df(spark, rows + outlier_rows))
    rejected = count_row_occurrences(
        result_df.filter("NOT kept"), "doc_id", "base_failed"
    )
    assert rejected == Counter((row[0], False) for row in outlier_rows)


def test_robust_distance_approximates_true_mahalanobis_despite_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 9]])
    inliers = rng.multivariate_normal([5, -3, 0], covariance, 3000)
    # These outliers look normal in each individual dimension and are numerous enough to go
    # undetected with a non-robust covariance estimate (the masking effect).
    outliers = rng.normal([8, -4.5, 0], 0.1, (600, 3))
    points = np.vstack([inliers, outliers])
    rows = [(n, "all", *point) for n, point in enumerate(points.tolist())]
    points_df = create_df(
        spark, rows, "number long, kind string, x double, y double, z double"
    )
    scored_df = with_robust_distance(points_df, ["kind"], dict.fromkeys("xyz", 1e-3))
    distances = np.array(
        [row.distance for row in scored_df.orderBy("number").collect()]
    )

    x, y, z = (points - [5, -3, 0]).T
    expected = (x * x - 3.6 * x * y + 4 * y * y) / 0.76 + z * z / 9
    assert np.median(distances / expected) == pytest.approx(1, abs=0.1)
    assert distances[3000:].min() > chi_square_quantile(0.999, 3)
