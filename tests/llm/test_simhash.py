"""Tests that SimHash fingerprints, BK-tree searches and groups match a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm import by_hand
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    count_row_occurrences,
)
from wakeline.llm.bk_forest import NODE_DTYPE, build_forest, search_forest
from wakeline.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)


def make_near_duplicate_fingerprints(count):
    """Build clusters and chains of distinct fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], fingerprints[-1], rng.choice(fingerprints)])
            ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_search_finds_all_neighbors_within_radius_in_same_tree(radius):
    fingerprints = make_near_duplicate_fingerprints(400)
    tree_ids = np.arange(len(fingerprints)) % 3
    nodes = build_forest(fingerprints[tree_ids > 0], tree_ids[tree_ids > 0])
    probes = build_forest(fingerprints, tree_ids)
    matches = [
        pair for batch in search_forest(nodes, probes, radius) for pair in zip(*batch)
    ]
    within_radius = (
        np.bitwise_count(fingerprints[:, None] ^ nodes["fingerprint"]) <= radius
    )
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & (tree_ids[:, None] == nodes["tree"])))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "usual_tree_nodes", [64, 1e-6], ids=["four_blocks", "six_blocks"]
)
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "shuffled"])
def test_splitting_shards_preserves_connected_components(
    spark, monkeypatch, usual_tree_nodes, broadcast_bytes
):
    monkeypatch.setattr("wakeline.llm.simhash._USUAL_TREE_NODES", usual_tree_nodes)
    fingerprints = make_near_duplicate_fingerprints(600).view(np.int64).tolist()
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint long")
    edges_df = link_fingerprints(
        fingerprints_df, shard_nodes=64, broadcast_bytes=broadcast_bytes
    )
    assert by_hand.find_connected_components(
        fingerprints, edges_df.collect()
    ) == by_hand.find_hamming_components(fingerprints)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("spare_bytes", [0, -1])
def test_broadcasts_trees_only_within_size_threshold(spark, capsys, spare_bytes):
    n_fingerprints, trees_per_fingerprint = 100, 4
    threshold = (
        n_fingerprints * trees_per_fingerprint * NODE_DTYPE.itemsize + spare_bytes
    )
    link_fingerprints(
        spark.range(n_fingerprints).toDF("fingerprint"), broadcast_bytes=threshold
    ).explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == (spare_bytes >= 0)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows()
        + [(100 + n, f"{prose(n % 3, 700)} {'edit ' * n}") for n in range(30)],
        [],
    ],
    ids=["odd", "empty"],
)
def test_assigns_fingerprint_and_min_doc_id_of_component(spark, rows):
    doc_fingerprints = [(doc_id, by_hand.fingerprint(text)) for doc_id, text in rows]
    roots = by_hand.find_hamming_components(
        fingerprint for _, fingerprint in doc_fingerprints
    )
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    groups = group_near_duplicates(create_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == (
        Counter(
            (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
            for doc_id, fingerprint in doc_fingerprints
        )
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected_rows = [(1, None), (3, prose(1)), (3, prose(2)), (None, prose(3))]
    duplicate_rows = [
        (2, " "),
        (3, prose(1)),
        (None, prose(1)),
        (None, prose(3)),
        (4, f" {prose(2)}\n"),
    ]
    tied_rows = [(3, prose(1), "en"), (3, prose(1), "de")]
    documents_df = create_documents_df(
        spark, expected_rows + duplicate_rows + tied_rows
    ).fillna({"lang": "fr"})
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns and count_row_occurrences(
        deduped_df, "doc_id", "text"
    ) == Counter(expected_rows)
    assert count_row_occurrences(deduped_df, "lang") == {("de",): 1, ("fr",): 3}


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_shuffles_text_once(spark, capsys):
    drop_near_duplicates(
        create_documents_df(spark, [(1, prose(1)), (None, prose(2))])
    ).explain()
    plan = capsys.readouterr().out
    n_text_shuffles, n_key_shuffles = 1, 1
    assert plan.count("Exchange hashpartitioning") == n_text_shuffles + n_key_shuffles
    assert "row_number(), 1, Partial" in plan
