"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

The index is partitioned by document, as in search engines: each task sorts the postings of its own
documents by term and writes them out. Building it needs no shuffle, and the posting list of a very
frequent term is spread across all files.
"""

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import ConfigError
from tailwatch.frames import evaluate_once
from tailwatch.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    broadcast_if_small,
    checkpoint_to_storage,
    text_or_empty,
)

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Number of posting lists to intersect per phrase. The lists of more frequent terms are longer than
# the few remaining candidate texts, so the rest of the phrase is verified against those texts.
_NUM_INTERSECTED_POSTING_LISTS = 3


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _explode_terms(
    rows: DataFrame, words: Column, position_col: str, *key_cols: str
) -> DataFrame:
    exploded = rows.select(*key_cols, F.posexplode(words).alias(position_col, "word"))
    return exploded.select(F.xxhash64("word").alias("term"), *key_cols, position_col)


class PositionalIndex:
    """An index of word positions in a corpus. Build it once and search any number of phrases.

    To persist an index, write its `postings` to a table and pass that in with the same documents.
    """

    def __init__(self, docs: DataFrame, postings: DataFrame | None = None):
        self.corpus = Corpus(docs)
        self._documents = self.corpus.keyed()
        if postings is None:
            unsorted = _explode_terms(
                self._documents,
                tokenize_words(text_or_empty()),
                "position",
                *DOC_KEY_COLUMNS,
            )
            postings = checkpoint_to_storage(unsorted.sortWithinPartitions("term"))
        self.postings = postings

    def search(self, queries: DataFrame, slop: int = 0) -> DataFrame:
        """Find the `text` of each query. Returns `query_id`, `doc_id`, `start`, `end` and `exact`.

        `start` and `end` are word offsets. With a positive `slop`, each word may be up to that many
        positions from its expected position relative to the query's rarest word, and `exact` is
        true if no word is displaced. A query with no words matches nothing. Duplicate document
        rows produce duplicate matches.
        """
        phrases = queries.select(
            tokenize_words(text_or_empty()).alias("words"),
            F.col("query_id").alias("tag"),
        )
        matches = self.annotate(phrases, slop).select("doc_id", F.inline("matches"))
        query_id = F.explode("tags").alias("query_id")
        return matches.select(query_id, "doc_id", "start", "end", "exact")

    def annotate(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every corpus row with `n_words` and its `matches` for `phrases` (`words`, `tag`).

        A match is a struct of `start`, `end`, `exact` and the `tags` of all phrases with its words.
        Each document's matches are sorted by position.
        """
        if slop < 0:
            raise ConfigError("slop must not be negative")
        phrases = checkpoint_to_storage(
            phrases.where(F.size("words") > 0)
            .groupBy("words")
            .agg(F.sort_array(F.collect_set("tag")).alias("tags"))
            .withColumn("phrase", F.monotonically_increasing_id())
        )
        candidates = checkpoint_to_storage(
            self._intersect(self._rarest_terms(phrases), slop)
            .join(phrases, "phrase")
            .groupBy(DOC_KEY_COLUMNS)
            .agg(F.collect_set(F.struct("start", "words", "tags")).alias("candidates"))
        )
        rows = evaluate_once(
            self._documents.join(candidates, DOC_KEY_COLUMNS, "left"),
            words=tokenize_words(text_or_empty()),
        )
        matches = _verify_phrase_matches(
            F.coalesce("candidates", F.array()), F.col("words"), slop
        )
        rows = evaluate_once(
            rows, n_words=F.size("words").cast("long"), matches=matches
        )
        return rows.drop("words", "candidates")

    def _postings_of(self, terms: DataFrame, max_terms: int) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(terms, max_terms), "term", "left_semi"
        )

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Return the rarest terms and their offsets for each phrase whose words are all indexed."""
        terms = _explode_terms(phrases, F.col("words"), "offset", "phrase")
        vocabulary = checkpoint_to_storage(terms.select("term").distinct())
        term_counts = (
            self._postings_of(vocabulary, vocabulary.count()).groupBy("term").count()
        )
        terms_by_frequency = F.sort_array(
            F.collect_list(F.struct("count", "offset", "term"))
        )
        return checkpoint_to_storage(
            terms.join(checkpoint_to_storage(term_counts), "term", "left")
            .groupBy("phrase")
            .agg(
                F.slice(terms_by_frequency, 1, _NUM_INTERSECTED_POSTING_LISTS).alias(
                    "rarest"
                )
            )
            .where(F.col("rarest")[0]["count"].isNotNull())
        )

    def _intersect(self, phrase_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the rarest terms' offset-adjusted posting lists to find candidate matches."""
        n_phrases = phrase_terms.count()
        # Phrases with too few words reuse their terms.
        probes = [
            F.get("rarest", rank % F.size("rarest"))
            for rank in range(_NUM_INTERSECTED_POSTING_LISTS)
        ]
        phrase_terms = phrase_terms.select(
            "phrase",
            *[probe.term.alias(f"term_{rank}") for rank, probe in enumerate(probes)],
            *[
                probe.offset.alias(f"offset_{rank}")
                for rank, probe in enumerate(probes)
            ],
        )
        is_rarest_term = F.col("term") == F.col("term_0")
        candidates = self.postings.join(
            broadcast_if_small(phrase_terms, n_phrases), is_rarest_term
        )
        candidates = candidates.withColumn(
            "start", F.col("position") - F.col("offset_0")
        )
        for rank in range(1, _NUM_INTERSECTED_POSTING_LISTS):
            term = F.col(f"term_{rank}")
            expected_position = F.col("start") + F.col(f"offset_{rank}")
            postings = self._postings_of(
                phrase_terms.select(term.alias("term")), n_phrases
            )
            if slop:
                nearby_positions = F.sequence(
                    F.col("position") - slop, F.col("position") + slop
                )
                postings = postings.withColumn("position", F.explode(nearby_positions))
            candidates = candidates.withColumns(
                {"term": term, "position": expected_position}
            )
            candidates = candidates.join(
                postings, [*DOC_KEY_COLUMNS, "position", "term"], "left_semi"
            )
        return candidates.select(*DOC_KEY_COLUMNS, "phrase", "start")


def _verify_phrase_matches(candidates: Column, words: Column, slop: int) -> Column:
    """Check every word of each candidate against the document and return the sorted matches.

    Words are looked up by index, because a slice inside an array function copies the whole array.
    """

    def all_words_within(candidate: Column, distance: int) -> Column:
        def is_near(word: Column, offset: Column) -> Column:
            positions = [
                candidate.start + offset + shift
                for shift in range(-distance, distance + 1)
            ]
            return reduce(
                or_, [word.eqNullSafe(F.get(words, position)) for position in positions]
            )

        return F.array_min(F.transform(candidate.words, is_near))

    def to_match(candidate: Column) -> Column:
        return F.struct(
            F.greatest(candidate.start, F.lit(0)).alias("start"),
            F.least(candidate.start + F.size(candidate.words), F.size(words)).alias(
                "end"
            ),
            all_words_within(candidate, 0).alias("exact"),
            candidate.tags.alias("tags"),
        )

    return F.sort_array(
        F.transform(F.filter(candidates, lambda c: all_words_within(c, slop)), to_match)
    )
