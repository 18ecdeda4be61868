"""Detect benchmark contamination in training documents by phrase search on a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import ConfigError
from tailwatch.frames import evaluate_once
from tailwatch.llm.corpus import text_or_empty
from tailwatch.llm.inverted_index import PositionalIndex, tokenize_words


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    slop: int = 0,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items (`item_id`, `text`).

    An n-gram is `window_words` consecutive words of an item, or all words of a shorter item. A
    document word is covered if it lies inside an n-gram match. With a positive `slop`, n-grams
    whose words have moved by up to that many positions also match. Pass the `postings` of an
    existing index of these documents to avoid rebuilding it.

    Adds `n_words`, `n_hit` (the covered word count), `hits` (the matches, as word ranges
    [start, end)), the sorted `item_ids` that match, and `contaminated`, which is true if at least
    one word and at least `min_percent` percent of the words are covered.

    Null texts have no words, so they never match. An item with a null id can match but is not
    listed. Duplicate items count once, and duplicate documents each keep their row. With an empty
    benchmark nothing is contaminated; with no documents the result is empty.
    """
    if window_words < 1:
        raise ConfigError("window_words must be at least 1")
    items = evaluate_once(
        benchmark.select("item_id", "text"), words=tokenize_words(text_or_empty())
    )
    items = items.where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(window_words))
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size("words") - width),
        lambda start: F.transform(
            F.sequence(start, start + width - 1), lambda i: F.get("words", i)
        ),
    )
    phrases = items.select(
        F.explode(ngrams).alias("words"), F.col("item_id").alias("tag")
    )

    index = PositionalIndex(docs, postings)
    added_cols = {
        "n_hit": _count_covered_words(F.col("matches")),
        "hits": F.transform("matches", lambda match: match.dropFields("exact", "tags")),
        "item_ids": F.sort_array(F.array_distinct(F.flatten("matches.tags"))),
    }
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    annotated_df = (
        index.annotate(phrases, slop)
        .withColumns(added_cols)
        .withColumn("contaminated", is_contaminated)
    )
    return index.corpus.result(annotated_df, "n_words", *added_cols, "contaminated")


def _count_covered_words(matches: Column) -> Column:
    """Return the size of the union of the match ranges, which must be sorted by start."""

    def make_state(n_words: Column, max_end: Column) -> Column:
        return F.struct(n_words.cast("long").alias("n_words"), max_end.alias("reach"))

    def merge_range(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.end)
        return make_state(
            acc.n_words + max_end - F.greatest(acc.reach, match.start), max_end
        )

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_range).n_words
