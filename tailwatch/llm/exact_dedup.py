"""Exact deduplication by sorting text bytes, using only DataFrame operations.

Sampled splitters range-partition the corpus by content. Spark's external sort orders each range,
which makes duplicates adjacent, and each text is compared in full with the previous one.

A row's sort key (the `place` column) is its content prefix, then a content hash, then an id hash
as a salt. This keeps splitters short and lets them split texts with a common prefix, or a hot key
(heavily duplicated content). If the rows of a hot key also share an id, all rows are checkpointed
with generated ids, which are used as the salt instead.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwatch.frames import evaluate_once, shuffle_partitions
from tailwatch.llm.corpus import Corpus, checkpoint_to_storage, text_or_empty

# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
_RANGES_PER_TASK = 8
_MAX_RANGES = 200_000
_SAMPLES_PER_RANGE = 8
_PREFIX_BYTES = 8
_HASH_DIGITS = 16


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in " \t\n\v\f\r":
        text = F.replace(text, F.lit(character))
    return text


def longest_first(text: Column) -> Column:
    """Return a `preference` value that ranks the text with the most code points first."""
    return -F.length(text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    preference: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Group documents by normalised text and mark one row per group to keep.

    The row whose text has the smallest `preference` is kept, with ties broken by the smallest id.
    Adds `keep_id` (that row's id), `group_size`, `kept` and `text_sha256` (of the normalised text).

    Null text is treated as empty, and null ids sort last. Duplicate rows all count towards the
    group size, and exactly one row per group is kept. Empty input gives an empty result.
    """
    corpus = Corpus(docs)
    content = normalise(text_or_empty()).cast("binary")
    rank = F.struct(
        (preference(text_or_empty()) if preference else F.lit(0)).alias("preference"),
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
    )
    rows = corpus.rows.withColumn("salt", F.col("doc_id"))
    sampled_keys = _sample_sort_keys(rows, content)
    if len(set(sampled_keys)) < len(sampled_keys):
        # Checkpoint the generated ids so that they are stable across task retries.
        rows = checkpoint_to_storage(
            rows.withColumn("salt", F.monotonically_increasing_id())
        )
        sampled_keys = _sample_sort_keys(rows, content)
    splitters, hot_keys = _get_splitters_and_hot_keys(sampled_keys)
    keyed = _with_sort_key(rows, content).withColumns(
        {"range": _find_range_id(F.col("place"), splitters), "rank": rank}
    )
    # Recompute the content after the shuffle to avoid shuffling two copies of each text.
    partitioned = keyed.drop("content", "place", "salt").repartition("range")
    groups = _group_adjacent_duplicates(evaluate_once(partitioned, content=content))
    if hot_keys:
        unsalted_key = F.left("place", F.length("place") - _HASH_DIGITS)
        groups = _merge_split_groups(groups, keyed.where(unsalted_key.isin(hot_keys)))
    return corpus.result(groups, "keep_id", "group_size", "kept", "text_sha256")


def _with_sort_key(rows: DataFrame, content: Column) -> DataFrame:
    sort_key = F.concat(
        F.rpad(F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"),
        F.lpad(F.hex(F.xxhash64("content")), _HASH_DIGITS, "0"),
        F.lpad(F.hex(F.xxhash64("salt")), _HASH_DIGITS, "0"),
    )
    return evaluate_once(evaluate_once(rows, content=content), place=sort_key)


def _sample_sort_keys(rows: DataFrame, content: Column) -> list[str]:
    """Return evenly spaced sort keys from a sample, roughly one per range."""
    n_ranges = min(shuffle_partitions(rows) * _RANGES_PER_TASK, _MAX_RANGES)
    sample = rows.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(rows.count(), 1)), seed=0
    )
    sort_keys = sorted(
        row.place for row in _with_sort_key(sample, content).select("place").collect()
    )
    return sort_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _get_splitters_and_hot_keys(sampled_keys: list[str]) -> tuple[list[str], list[str]]:
    """Return the splitters, and the unsalted keys that are too frequent for a single range.

    A splitter keeps its salt only for these hot keys, so no other group is split across ranges.
    """
    key_counts = Counter(key[:-_HASH_DIGITS] for key in sampled_keys)
    splitters = {
        k if key_counts[k[:-_HASH_DIGITS]] > 1 else k[:-_HASH_DIGITS]
        for k in sampled_keys
    }
    return sorted(splitters), [key for key, n in key_counts.items() if n > 1]


def _find_range_id(sort_key: Column, splitters: list[str]) -> Column:
    """Count the splitters less than or equal to `sort_key`, using binary search."""
    bounds = F.split(F.lit(",".join(["", *splitters])), ",")
    steps = F.lit([1 << power for power in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= sort_key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def _group_adjacent_duplicates(partitioned: DataFrame) -> DataFrame:
    """Group consecutive rows with equal content in each sorted range, marking the first as kept."""
    sort_window = Window.partitionBy("range").orderBy("content", "rank")
    flagged = partitioned.withColumns(
        {
            "kept": ~F.lag("content").over(sort_window).eqNullSafe(F.col("content")),
            "position": F.row_number().over(sort_window),
            "text_sha256": F.sha2("content", 256),
        }
    )
    running_window = Window.partitionBy("range").orderBy("position")
    group_window = Window.partitionBy("range", "group")
    return flagged.withColumn(
        "group", F.count_if("kept").over(running_window)
    ).withColumns(
        {
            "keep_id": F.max(F.when(F.col("kept"), F.col("doc_id"))).over(group_window),
            "group_size": F.count("*").over(group_window),
        }
    )


def _merge_split_groups(groups: DataFrame, hot_key_rows: DataFrame) -> DataFrame:
    """Merge groups that were split across ranges, so each has one total size and one kept row.

    Each task pre-aggregates its own rows. There are fewer such groups than splitters, so the
    totals are safe to broadcast.
    """
    group_totals = (
        hot_key_rows.groupBy("content")
        .agg(
            F.count("*").alias("whole_size"),
            F.min(F.struct("rank", "range")).alias("best"),
        )
        .select(F.sha2("content", 256).alias("text_sha256"), "whole_size", "best")
    )
    is_split = F.col("best").isNotNull()
    return groups.join(F.broadcast(group_totals), "text_sha256", "left").withColumns(
        {
            "keep_id": F.when(is_split, F.col("best.rank.doc_id")).otherwise(
                F.col("keep_id")
            ),
            "group_size": F.coalesce("whole_size", "group_size"),
            "kept": F.col("kept")
            & (~is_split | (F.col("range") == F.col("best.range"))),
        }
    )
