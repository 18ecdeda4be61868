"""Deduplicate substrings by removing passages that occur earlier in the corpus.

1. Use recompression to assign each word window an anchor: a high-level symbol shared by all
   identical windows. Only windows whose anchor occurs more than once can be duplicates.
2. Shuffle those candidates by anchor, sort them in corpus order and compare fingerprints of their
   full contents. Keep the first occurrence of each.
3. Join the duplicate windows back to their documents and remove the words they cover.

Intermediate shuffles carry no text, only one row per anchor (about one for every four words).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import ConfigError
from tailwatch.llm import arrays
from tailwatch.llm.arrays import Words
from tailwatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    checkpoint_to_storage,
    temporary_table,
    with_arrow_text_columns,
)
from tailwatch.llm.recompression import compute_anchors

# Anchors more frequent than this are salted with the window fingerprint to avoid shuffle skew.
_HOT_ANCHOR_THRESHOLD = 256

# A span is `n` consecutive windows in a document, starting at word index `first`.
_SPAN_SCHEMA = "key_id long, key_text long, first long, n long"
_SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "first", "n"]


def remove_duplicate_substrings(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove all words covered by a window that duplicates an earlier window in the corpus.

    Words are split on ASCII whitespace and compared exactly. Corpus order is by `doc_id`, then by
    position within the document. Duplicates are detected on the original text, before any removal,
    and two windows match if their anchors and 64-bit fingerprints are equal.

    Adds `n_words`, `n_removed`, `removed` (word ranges [start, end)) and `kept_text`, which is the
    text without the removed words and their trailing whitespace.

    Null text is treated as empty, and texts shorter than a window are unchanged. Null IDs sort
    last, and different texts with the same ID are ordered by hash. Rows with the same ID and text
    count as one document and get the same result. Empty input returns an empty result.
    """
    if window_words < 1:
        raise ConfigError("window_words must be at least 1")
    corpus = Corpus(docs)
    keyed_docs = corpus.keyed()
    texts = keyed_docs.select(*DOC_KEY_COLUMNS, "text")
    duplicate_spans = checkpoint_to_storage(
        texts.join(_find_candidate_spans(texts, window_words), DOC_KEY_COLUMNS)
        # Shuffle keys depend on per-chunk deduplication, so task retries must see the same chunks.
        .sortWithinPartitions(DOC_KEY_COLUMNS)
        .mapInArrow(
            partial(_fingerprint_candidates, window_words),
            f"{_SPAN_SCHEMA}, meet long, names binary",
        )
        .repartition("meet")
        .sortWithinPartitions("meet", *DOC_KEY_COLUMNS, "first")
        .mapInArrow(_verify_duplicate_spans, _SPAN_SCHEMA)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("first", "n")).alias("repeats"))
    )
    deduplicated = with_arrow_text_columns(
        keyed_docs.join(duplicate_spans, DOC_KEY_COLUMNS, "left"),
        partial(_remove_spans, window_words),
        "n_words long, n_removed long, removed array<struct<start long, end long>>, "
        "kept_text string",
        "repeats",
    )
    return corpus.result(deduplicated, "n_words", "n_removed", "removed", "kept_text")


def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Collect, for each document, the spans whose anchor occurs more than once in the corpus."""
    span = F.struct(
        "first", "n", "anchor", (F.col("count") > _HOT_ANCHOR_THRESHOLD).alias("hot")
    )
    candidates = F.sort_array(F.collect_set(span)).alias("suspects")
    parsed = texts.mapInArrow(
        partial(_emit_anchor_spans, width), f"{_SPAN_SCHEMA}, anchor long"
    )
    with temporary_table(parsed) as anchor_spans:
        # Spark only splits a skewed join key if neither side comes directly from an aggregation.
        repeated_anchors = checkpoint_to_storage(
            anchor_spans.groupBy("anchor").count().where(F.col("count") > 1)
        )
        return checkpoint_to_storage(
            anchor_spans.join(repeated_anchors, "anchor")
            .groupBy(DOC_KEY_COLUMNS)
            .agg(candidates)
        )


def _emit_anchor_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one span per anchor occurrence."""
    for chunk in arrays.iter_text_chunks(batches):
        words = Words(chunk["text"])
        n_windows = (words.count - width + 1).clip(min=0)
        if not n_windows.any():
            continue
        # Parsing the concatenated texts is safe because an anchor depends only on its own window.
        anchor_ids, anchor_starts = compute_anchors(words.hashes(), width)
        window_idx, row_idx = arrays.concat_ranges(
            words.first[:-1], n_windows
        ), arrays.segment_ids(n_windows)
        first, n = arrays.find_runs(anchor_ids[window_idx], anchor_starts[window_idx])
        window_idx, row_idx = window_idx[first], row_idx[first]
        yield pa.record_batch(
            {key: chunk[key].take(row_idx) for key in DOC_KEY_COLUMNS}
            | {
                "first": window_idx - words.first[row_idx],
                "n": n,
                "anchor": anchor_ids[window_idx].view(np.int64),
            }
        )


class _Windows(NamedTuple):
    """Word windows with their corpus position, shuffle key (`meet`) and fingerprint (`name`)."""

    key_id: np.ndarray
    key_text: np.ndarray
    start: np.ndarray
    meet: np.ndarray
    name: np.ndarray

    def where(self, mask: np.ndarray) -> "_Windows":
        return _Windows(*(column[mask] for column in self))

    def are_repeats(self) -> np.ndarray:
        """Return a mask of the windows that duplicate a window at an earlier position.

        Identical windows must already be in corpus order.
        """
        order = np.lexsort((self.meet, self.name))
        first, n = arrays.find_runs(self.name[order], self.meet[order])
        first_occurrence = np.empty_like(order)
        first_occurrence[order] = np.repeat(order[first], n)
        position_columns = self.key_id, self.key_text, self.start
        return np.any(
            [column != column[first_occurrence] for column in position_columns], axis=0
        )

    def stretches(self, *extra_keys: np.ndarray) -> tuple[np.ndarray, dict]:
        """Merge consecutive windows into spans. Return their start indices and the span columns."""
        shift = self.start - np.arange(len(self.start))
        first, n = arrays.find_runs(self.key_id, self.key_text, shift, *extra_keys)
        columns = self.key_id[first], self.key_text[first], self.start[first], n
        return first, dict(zip(_SPAN_COLUMNS, columns))


def _fingerprint_candidates(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate spans with their window fingerprints, or null for duplicates within a chunk.

    Deduplicating locally limits skew: a very common passage reaches its shuffle key only once per
    chunk.
    """
    for chunk in arrays.iter_text_chunks(batches):
        chunk = chunk.sort_by([(key, "ascending") for key in DOC_KEY_COLUMNS])
        words = Words(chunk["text"])
        candidates = chunk["suspects"]
        first, n, anchor, is_hot = map(np.asarray, candidates.flatten().flatten())
        row_idx = np.repeat(
            arrays.segment_ids(candidates.value_lengths().to_numpy()), n
        )
        start = arrays.concat_ranges(first, n)
        fingerprints = arrays.rolling_hashes(words.hashes(), width)[
            words.first[row_idx] + start
        ].view(np.int64)
        shuffle_keys = np.repeat(anchor, n) + np.where(
            np.repeat(is_hot, n), fingerprints, 0
        )
        windows = _Windows(
            *(chunk[key].to_numpy()[row_idx] for key in DOC_KEY_COLUMNS),
            start,
            shuffle_keys,
            fingerprints,
        )

        is_local_duplicate = windows.are_repeats()
        _, duplicate_spans = windows.where(is_local_duplicate).stretches()
        salt_keys = duplicate_spans["key_id"] ^ duplicate_spans["first"]
        yield pa.record_batch(
            duplicate_spans
            | {"meet": salt_keys, "names": pa.nulls(len(salt_keys), pa.binary())}
        )
        windows = windows.where(~is_local_duplicate)
        first, unverified_spans = windows.stretches(windows.meet)
        packed_fingerprints = arrays.from_bytes(
            windows.name,
            fingerprints.itemsize * arrays.lengths_to_offsets(unverified_spans["n"]),
        )
        yield pa.record_batch(
            unverified_spans
            | {"meet": windows.meet[first], "names": packed_fingerprints}
        )


def _verify_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows. Input must be sorted by shuffle key, then corpus order."""
    seen = _Windows(*[np.empty(0, np.int64)] * len(_Windows._fields))
    for batch in batches:
        yield batch.filter(batch["names"].is_null()).select(_SPAN_COLUMNS)
        batch = batch.filter(batch["names"].is_valid())
        if not batch.num_rows:
            continue
        key_id, key_text, first, n, shuffle_keys = (
            c.to_numpy() for c in batch.columns[:-1]
        )
        fingerprints = arrays.to_bytes(batch["names"])[0].view(np.int64)
        start = arrays.concat_ranges(first, n)
        incoming = (
            key_id.repeat(n),
            key_text.repeat(n),
            start,
            shuffle_keys.repeat(n),
            fingerprints,
        )
        windows = _Windows(*map(np.concatenate, zip(seen, incoming)))
        is_duplicate = windows.are_repeats()
        seen = windows.where(~is_duplicate & (windows.meet == shuffle_keys[-1]))
        duplicate_spans = windows.where(is_duplicate).stretches()[1]
        yield pa.record_batch(
            duplicate_spans, schema=batch.select(_SPAN_COLUMNS).schema
        )


def _remove_spans(width: int, texts: pa.Array, repeats: pa.ListArray) -> dict:
    words = Words(texts)
    first, n = map(np.asarray, repeats.flatten().flatten())
    first = first + words.first[:-1].repeat(
        repeats.value_lengths().fill_null(0).to_numpy()
    )
    coverage_deltas = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(coverage_deltas, first, 1)
    np.add.at(coverage_deltas, first + n + width - 1, -1)
    is_covered, row_idx = np.cumsum(coverage_deltas[:-1]) > 0, arrays.segment_ids(
        words.count
    )

    start, n = arrays.find_runs(is_covered, row_idx)
    start, n = start[is_covered[start]], n[is_covered[start]]
    row_idx, end = row_idx[start], start + n
    next_word_offset = np.append(words.start, len(words.data))[end]
    n_bytes = (
        np.minimum(next_word_offset, words.offsets[row_idx + 1] - 1)
        - words.start[start]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(words.start[start], n_bytes)] = keep_mask[
        words.offsets[1:] - 1
    ] = False

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_idx, weights, len(texts)).astype(np.int64)

    offsets = arrays.lengths_to_offsets(
        pc.binary_length(texts).to_numpy() - sum_per_text(n_bytes)
    )
    return {
        "n_words": words.count,
        "n_removed": sum_per_text(n),
        "removed": arrays.build_list_array(
            sum_per_text(None),
            start=start - words.first[row_idx],
            end=end - words.first[row_idx],
        ),
        "kept_text": arrays.from_bytes(words.data[keep_mask], offsets, pa.string()),
    }
