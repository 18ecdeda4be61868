"""Tests for the positional index and contamination detection, checked against a brute-force scan."""

import random
import re

import pytest

from tailwatch.frames import create_local_df
from tailwatch.llm import queries
from tailwatch.llm.decontamination import find_contamination
from tailwatch.llm.inverted_index import PositionalIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    random_text,
    collect_results,
    uses_python_udf,
)
from tests.support import to_sorted_tuples

ADDED_COLUMNS = "n_words", "n_hit", "hits", "item_ids", "contaminated"
QUESTION = random_text(30)


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def run_decontamination(spark, rows, items):
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    result_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert not uses_python_udf(result_df)
    return collect_results(result_df, *ADDED_COLUMNS)


@pytest.mark.parametrize(
    "max_broadcast", [1000, 0], ids=["small benchmark", "large benchmark"]
)
def test_finds_all_ngram_matches(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr("tailwatch.llm.corpus._MAX_BROADCAST_ROWS", max_broadcast)
    rng, words = random.Random(1), QUESTION.split()
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (10, QUESTION),
        (2, "Ärger, K9"),
        (3, "lone"),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (6, "x " * 15),
        (None, random_text(40, seed=907)),
        (7, "x y " * 7),
    ]
    texts = [
        QUESTION.upper().replace(" ", "_-\n"),
        " ".join(words[:12]),
        " ".join(words[4:17]),
    ]
    texts += [" ".join(words[:n] + ["other"] + words[n + 1 : 13]) for n in range(13)]
    texts += [
        "ÄRGER k9",
        "ärger k9",
        "Ärger K9",
        "lone " + random_text(19, 2),
        "lone " + random_text(20, 2),
    ]
    texts += [" ".join(rng.choices(["x", "x y", "x " * 6], k=25)) for _ in range(20)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    ngram_index = {}
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - 12, 1) if item_tokens else 0):
            ngram_index.setdefault(item_tokens[start : start + 13], set()).add(item_id)
    results = run_decontamination(spark, rows, items)
    assert len(results) == len(rows)
    for row in results:
        tokens = tokenize(row["text"])
        spans = [
            (i, i + n)
            for n in set(map(len, ngram_index))
            for i in range(len(tokens) - n + 1)
        ]
        hits = sorted(span for span in spans if tokens[slice(*span)] in ngram_index)
        n_hit = len({position for span in hits for position in range(*span)})
        assert [tuple(hit.values()) for hit in row["hits"]] == hits
        assert (row["n_words"], row["n_hit"]) == (len(tokens), n_hit)
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= len(tokens))
        item_ids = {
            item_id for span in hits for item_id in ngram_index[tokens[slice(*span)]]
        }
        assert row["item_ids"] == sorted(item_ids - {None})


def test_long_document_identical_to_benchmark_item(spark):
    text = random_text(10_000)
    [row] = run_decontamination(spark, [(1, text)], [(2, text)])
    assert (row["n_hit"], len(row["hits"]), row["item_ids"]) == (
        10_000,
        10_000 - 12,
        [2],
    )


def test_empty_tables(spark):
    assert run_decontamination(spark, [], [(1, QUESTION)]) == []
    [row] = run_decontamination(spark, [(1, QUESTION)], [])
    assert [row[name] for name in ADDED_COLUMNS] == [30, 0, [], [], False]


def test_proximity_search_matches_within_slop(spark):
    texts = [
        "so rare old red fox",
        "rare old big red fox",
        "rare old a b red fox",
        "old red fox",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    index = PositionalIndex(docs, postings=PositionalIndex(docs).postings)
    query_df = create_local_df(
        spark, [(7, "Rare old red fox"), (8, None)], "query_id long, text string"
    )
    assert to_sorted_tuples(index.search(query_df)) == [(7, 0, 1, 5, True)]
    assert to_sorted_tuples(index.search(query_df, slop=1)) == [
        (7, 0, 1, 5, True),
        (7, 1, 0, 4, False),
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries.BENCHMARK_OVERLAP_SQL)
