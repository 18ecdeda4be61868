"""Tests for resharding: min-cost flow plans checked against closed-form optima, and the output files."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tailwatch.errors import ConfigError, StoreError
from tailwatch.llm.min_cost_flow import plan_min_cost_transfers, allocate_proportionally
from tailwatch.llm.queries import balanced_shards
from tailwatch.llm.sharding import ShardedTable, reshard
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, write_table
from tests.support import assert_same_rows, to_sorted_tuples


@given(
    st.lists(st.integers(0, 50), max_size=8),
    st.lists(st.integers(0, 5), min_size=1, max_size=8).filter(any),
    st.lists(st.sampled_from("abc"), min_size=8, max_size=8),
)
def test_plan_minimises_moved_and_cross_zone_bytes(sizes, capacities, zones):
    target_sizes = allocate_proportionally(sum(sizes), capacities)
    transfers = plan_min_cost_transfers(
        dict(enumerate(sizes)), target_sizes, dict(enumerate(zones))
    )
    sent = Counter()
    received = Counter()
    zone_surplus = Counter()
    for src, dst, n_bytes in transfers:
        sent[src] += n_bytes
        received[dst] += n_bytes
        zone_surplus[zones[src]] += n_bytes
        zone_surplus[zones[dst]] -= n_bytes
    assert (sent, received) == (
        Counter(dict(enumerate(sizes))),
        Counter(dict(enumerate(target_sizes))),
    )
    assert (
        sum(n for src, dst, n in transfers if src != dst) == (sent - received).total()
    )
    assert (
        sum(n for src, dst, n in transfers if zones[src] != zones[dst])
        == (+zone_surplus).total()
    )


@pytest.mark.parametrize("capacities", [[], [0, 0], [2, -1]])
def test_invalid_capacities_raise_config_error(capacities):
    with pytest.raises(ConfigError):
        allocate_proportionally(10, capacities)


def test_reshard_rewrites_only_files_with_moved_rows(spark, tmp_path):
    source_dir = tmp_path / "old [1] %20"
    source_dir.mkdir()
    for shard, ids in enumerate([range(20), range(20, 70), range(70, 80)]):
        write_table(
            source_dir, f"part-{shard}", doc_id=list(ids), text=["four"] * len(ids)
        )
    source_table = ShardedTable.from_parquet(spark, str(source_dir))
    scaled_out, moved_blocks = reshard(
        source_table, [1, 1, 1, 1], str(tmp_path / "grown")
    )

    assert [(b.old_shard, b.new_shard, b.n_bytes) for b in moved_blocks] == [
        (1, 2, 200),
        (1, 3, 400),
    ]
    assert set(source_table.files) & set(scaled_out.files) == {
        source_table.files[0],
        source_table.files[2],
    }
    assert ShardedTable.open(spark, str(tmp_path / "grown")) == scaled_out
    with pytest.raises(StoreError, match="already holds"):
        reshard(source_table, [1], str(tmp_path / "grown"))

    scaled_in, moved_blocks = reshard(scaled_out, [3, 1], str(tmp_path / "shrunk"))
    assignments = to_sorted_tuples(
        scaled_in.rows().select("shard", "slot", "row.doc_id")
    )
    assert {block.old_shard for block in moved_blocks} == {2, 3}
    assert {row[:2] for row in assignments} == {
        (s, i) for s, n in enumerate([60, 20]) for i in range(n)
    }
    assert sorted(row[2] for row in assignments) == list(range(80))
    assert len(list(Path(source_dir).iterdir())) == 3


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_reshard_preserves_all_rows_and_columns(spark, tmp_path, rows):
    docs = make_documents_df(spark, rows).selectExpr("*", "1 AS _metadata")
    docs.write.parquet(str(tmp_path / "old"))
    source_table = ShardedTable.from_parquet(spark, str(tmp_path / "old"))
    resharded_table, _ = reshard(source_table, [1] * 5, str(tmp_path / "new"))
    assert_same_rows(resharded_table.rows().select("row.*"), docs)


def test_query_returns_forty_balanced_shards_with_contiguous_slots(
    spark, corpus_dir, corpus_rows
):
    rows_by_shard = defaultdict(list)
    for row in balanced_shards(spark, corpus_dir).collect():
        text_bytes = corpus_rows[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        rows_by_shard[row.shard].append(row)
    all_rows = [row for rows in rows_by_shard.values() for row in rows]
    assert sorted(row.doc_id for row in all_rows) == sorted(corpus_rows)
    assert sorted(rows_by_shard) == list(range(40))
    mean_shard_size = sum(row.size for row in all_rows) / 40
    max_row_size = max(row.size for row in all_rows)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - mean_shard_size) <= max_row_size
