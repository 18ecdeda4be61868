"""Tests for sort-based exact deduplication, checked against in-memory grouping by normalised text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tailwatch.errors import SchemaError
from tailwatch.llm import queries
from tailwatch.llm.exact_dedup import find_exact_duplicates, longest_first
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    collect_results,
    uses_python_udf,
)

ADDED_COLUMNS = "keep_id", "group_size", "kept", "text_sha256"
# Two hot keys, plus small duplicate groups whose texts differ only after a long common prefix.
SKEWED_ROWS = [
    (n, ["same text" + " " * (n % 7), None, f"{'a common start ' * 9}{n % 900}"][n % 3])
    for n in range(6000)
]


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (1, "a b"), (2, "a b"), (3, "ab\n"), (4, "Ab"), (5, "ab\0")],
        SKEWED_ROWS,
        [],
    ],
    ids=["odd", "crowded", "empty"],
)
def test_duplicate_groups_match_reference(spark, rows):
    def hash_text(text):
        return hashlib.sha256(re.sub(r"[ \t-\r]", "", text or "").encode()).hexdigest()

    def sort_key(doc_id, text):
        return -len(text or ""), doc_id is None, doc_id

    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hash_text(text)].append(sort_key(doc_id, text))
    results = collect_results(
        find_exact_duplicates(make_documents_df(spark, rows), preference=longest_first),
        *ADDED_COLUMNS,
    )
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    for row in results:
        group = groups[hash_text(row["text"])]
        assert (row["keep_id"], row["group_size"]) == (min(group)[2], len(group))
    kept_keys = [
        (row["text_sha256"], sort_key(row["doc_id"], row["text"]))
        for row in results
        if row["kept"]
    ]
    assert sorted(kept_keys) == sorted(
        (text_hash, min(group)) for text_hash, group in groups.items()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_is_spread_across_partitions_and_keeps_min_id(spark):
    result_df = find_exact_duplicates(make_documents_df(spark, SKEWED_ROWS))
    assert not uses_python_udf(result_df)
    rows = result_df.select(
        "text", "keep_id", F.spark_partition_id().alias("task")
    ).collect()
    hot_key_rows = [row for row in rows if row.text is None]
    assert {row.keep_id for row in hot_key_rows} == {1}
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_keys_with_duplicate_ids_are_spread_across_partitions_and_keep_one_row(
    spark,
):
    hot_keys = [(7, "one row"), (None, None)]
    docs = make_documents_df(
        spark, hot_keys * 2000 + [(n, f"text {n}") for n in range(2000)]
    )
    rows = (
        find_exact_duplicates(docs).withColumn("task", F.spark_partition_id()).collect()
    )
    for doc_id, text in hot_keys:
        hot_key_rows = [row for row in rows if row.text == text]
        assert Counter((row.keep_id, row.group_size) for row in hot_key_rows) == {
            (doc_id, 2000): 2000
        }
        assert sum(row.kept for row in hot_key_rows) == 1
        assert (
            max(Counter(row.task for row in hot_key_rows).values())
            < len(hot_key_rows) / 3
        )


def test_missing_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="text"):
        find_exact_duplicates(make_documents_df(spark, []).drop("text"))


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.exact_copies(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries.EXACT_COPIES_SQL)
