"""Tests for BagMinHash, connected components and near-duplicate clustering, checked against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tailwatch.frames import create_local_df
from tailwatch.llm.arrays import mix64
from tailwatch.llm.bagminhash import (
    Bags,
    pairwise_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tailwatch.llm.components import connected_components
from tailwatch.llm.near_dedup import find_near_duplicates
from tailwatch.llm.queries import near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_results,
)

ADDED_COLUMNS = "class_id", "class_size", "kept"


def shingle_hashes(text):
    lowered = pc.utf8_lower(text or "").as_py()
    words = re.findall(r"[^ \t-\r]+", lowered)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        hash((shingle, occurrence))
        for shingle, n in counts.items()
        for occurrence in range(n)
    }


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(rows):
    bags = [shingle_hashes(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            0.79 < len(bags[a]) / len(bags[b]) < 1.26
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = [
        [rows[n][0] for n in members if rows[n][0] is not None] for members in clusters
    ]
    return Counter(
        (row[0], min(ids, default=None), len(cluster))
        for row, ids, cluster in zip(rows, member_ids, clusters)
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "weights",
    [
        [[1, 1, 1, 0], [0, 1, 1, 1]],
        [[3], [4]],
        [[5, 7, 1], [6, 2, 1]],
        [[1000, 1], [700, 300]],
        [[1] * 300 + [40], [2] * 300 + [11]],
    ],
)
def test_signature_collision_rate_estimates_weighted_jaccard(weights):
    weights = np.array(weights)
    signature_size = 128
    n_trials = 100
    bag_idx, element_idx = np.tile(weights, (n_trials, 1)).nonzero()
    element_hashes = mix64((1 + element_idx + bag_idx // 2 * 1000).astype(np.uint64))
    signatures = compute_signatures(
        Bags(bag_idx, element_hashes, weights[bag_idx % 2, element_idx]), signature_size
    )
    collision_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    expected_std = np.sqrt(expected * (1 - expected) / signature_size)
    assert collision_rates.mean() == pytest.approx(
        expected, abs=4 * expected_std / np.sqrt(n_trials)
    )
    assert collision_rates.std() == pytest.approx(expected_std, rel=0.3)


def test_signatures_and_similarities_are_independent_of_batching():
    texts = [
        "",
        "a",
        "b " * 900,
        "b " * 500,
        random_text(500),
        apply_random_edits(random_text(500), 9, 1),
        random_text(40) * 3,
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 128)[0]
        for text in texts
    ]
    assert (compute_signatures(bags, 128) == unbatched_signatures).all()
    expected = [
        [
            jaccard_similarity(shingle_hashes(left), shingle_hashes(right))
            for right in texts
        ]
        for left in texts
    ]
    assert pairwise_jaccard(bags.as_sets(), bags.as_sets()).tolist() == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(900, leaf) for leaf in range(100, 400)], (77, 77)]
    result_df = connected_components(
        create_local_df(spark, edges, "node long, root long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def make_edge_case_rows():
    base = random_text(104)
    phrase = random_text(8, seed=1) + " "
    texts = [base, base.upper(), *(" ".join(base.split()[:n]) for n in (84, 67))]
    texts += [
        phrase * 10,
        phrase * 11,
        phrase * 30,
        "too short",
        "Too  short",
        "too brief",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def make_skewed_rows():
    """Return a large near-duplicate cluster, near misses of it, and texts similar only to a near miss."""
    base = random_text(200)
    near_misses = [apply_random_edits(base, 6, seed) for seed in range(100, 130)]
    texts = [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(90)]
    return list(
        enumerate(
            [
                *texts,
                *near_misses,
                *(apply_random_edits(text, 1, 999) for text in near_misses[:10]),
            ]
        )
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_skewed_rows(), []],
    ids=["odd", "crowd", "empty"],
)
def test_clusters_match_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr("tailwatch.llm.tiles._BLOCK_ROWS", 16)
    results = collect_results(
        find_near_duplicates(make_documents_df(spark, rows)), *ADDED_COLUMNS
    )
    clusters = Counter(
        (row["doc_id"], row["class_id"], row["class_size"]) for row in results
    )
    assert clusters == brute_force_clusters(rows)
    kept_rows = [row for row in results if row["kept"]]
    assert all(row["doc_id"] == row["class_id"] for row in kept_rows)
    assert sum(row["class_size"] for row in kept_rows) == len(rows)


def test_hot_key_with_duplicate_ids_keeps_one_row_without_window_function(spark):
    result_df = find_near_duplicates(
        make_documents_df(
            spark, [(7, random_text(9))] * 3000 + [(8, random_text(9))] * 2
        )
    )
    assert "Window" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    row_counts = Counter(
        map(tuple, result_df.select("doc_id", *ADDED_COLUMNS).collect())
    )
    assert row_counts == {
        (7, 7, 3002, True): 1,
        (7, 7, 3002, False): 2999,
        (8, 7, 3002, False): 2,
    }


def test_query_matches_brute_force_clusters(spark, corpus_dir, corpus_rows):
    clusters = Counter(
        row[:3] for row in near_duplicate_classes(spark, corpus_dir).collect()
    )
    assert clusters == brute_force_clusters(
        [(doc_id, row["text"]) for doc_id, row in corpus_rows.items()]
    )
