"""Score documents for toxicity and locate toxic sentences using multiple-instance learning.

Only documents are labelled. Each sentence gets a logistic score from its cues (the selected word
and word-prefix features), and sentence scores are combined into a document score with a noisy-OR:

    P(toxic) = 1 - (1 - leak) * product of (1 - P(sentence))

The leak term accounts for toxic labels that no sentence explains. A sentence with no cues scores 0,
so length alone does not make a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.llm import arrays
from tailwatch.llm.arrays import Words
from tailwatch.llm.corpus import (
    Corpus,
    broadcast_if_small,
    checkpoint_to_storage,
    text_or_empty,
    with_arrow_text_columns,
)

# Features are whole words or prefixes of these byte lengths. Prefixes cover inflected forms.
_STEM_BYTES = 4, 5, 6, 7, 8
# Critical value of the G statistic at p = 0.01.
_MIN_ASSOCIATION = 6.63
# Minimum effect size: the fraction of otherwise non-toxic texts that a feature must make toxic.
# This filters out the many weak features.
_MIN_STRENGTH = 0.2
_IS_SENTENCE_END = np.array([byte in b".!?\n" for byte in range(256)])
# Non-ASCII punctuation, symbols and whitespace, which would otherwise be treated as letters.
_UNICODE_SENTENCE_END_PATTERN = r"[。！？؟।…]"
_UNICODE_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]"
_FILTER_BITS = 20
# Log-odds of a sentence whose cues all have zero weight, which is effectively non-toxic.
_BIAS = -6.0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted feature hashes (`cues`), their weights, and the log-odds of the leak term."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_features: int = 8192,
    max_occurrences: int = 1_500_000,
    l1_penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that `labels` (`doc_id`, `toxic`) marks as 0 or 1.

    Training uses a hash-based sample of at most `max_rows` labelled documents. Spark selects the
    `max_features` features most associated with the label. Only their occurrences are collected to
    the driver, and documents are downsampled if there are more than `max_occurrences` occurrences.

    Null ids and labels are ignored. Duplicate texts and labels are deduplicated, and a text is
    toxic if any of its labels is. Without toxic examples, every text scores below 0.5.
    """
    sample_df = _sample_labelled_texts(docs, labels, max_rows)
    cues = _select_features(sample_df, max_features)
    schema = "found array<struct<sentence long, cue long>>"
    bags = checkpoint_to_storage(
        with_arrow_text_columns(
            sample_df, partial(_extract_selected_features, cues), schema
        ).drop("text")
    )
    n_occurrences = bags.agg(F.sum(F.size("found"))).first()[0] or 1
    bags = (
        bags.where(F.col("draw") <= max_occurrences / n_occurrences)
        .toArrow()
        .sort_by("draw")
    )

    occurrences = bags["found"].combine_chunks()
    sentence_ids, cue_ids = map(np.asarray, occurrences.flatten().flatten())
    doc_indices = arrays.segment_ids(occurrences.value_lengths().to_numpy())
    run_starts, cue_counts = arrays.find_runs(doc_indices, sentence_ids)
    noisy_or = _NoisyOr(
        bags["toxic"].to_numpy() == 1,
        doc_indices[run_starts],
        arrays.segment_ids(cue_counts),
        cue_ids,
    )
    weights, leak = noisy_or.fit(len(cues), l1_penalty)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= threshold`, else 0) and `sentences`.

    `sentences` lists `start`, `end` (code points, end exclusive) and `score` of each sentence at or
    above the threshold, and always includes the top-scoring sentence of a flagged document. Null or
    empty text scores the leak probability. Rows are processed independently, so null or duplicate
    ids and empty inputs pass through.
    """
    corpus = Corpus(docs)
    scored_df = with_arrow_text_columns(
        corpus.rows,
        partial(_score_texts, model, threshold),
        "score double, sentences array<struct<start long, end long, score double>>",
    )
    scored_df = scored_df.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
    return corpus.result(scored_df, "score", "predicted", "sentences")


class _Sentences:
    """Sentence boundaries and word features for a batch of texts, with batch-wide sentence ids."""

    def __init__(self, texts: pa.Array):
        # Each step maps code points one-to-one, so positions stay valid for the original texts.
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_SENTENCE_END_PATTERN, "."
        )
        self.words = Words(
            pc.replace_substring_regex(texts, _UNICODE_SEPARATOR_PATTERN, " "),
            arrays.IS_LETTER,
        )
        self._ends = np.flatnonzero(arrays.translate(self.words.data, _IS_SENTENCE_END))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and feature hashes, for whole words and then for each prefix length."""
        lengths = self.words.end - self.words.start
        yield np.arange(len(lengths)), self.words.hashes()
        prefixes = self.words.eight_bytes(self.words.start, lengths)
        for n_bytes in _STEM_BYTES:
            word_indices = np.flatnonzero(lengths >= n_bytes)
            yield word_indices, arrays.mix64(
                prefixes[word_indices] & np.uint64(256**n_bytes - 1)
            )

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence id, cue id) pairs of all matches of `cues`."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[cues >> shift] = True
        pairs = []
        for word_indices, hashes in self.features():
            candidates = np.flatnonzero(
                prefilter.take((hashes >> shift).view(np.int64))
            )
            cue_ids = cues.searchsorted(hashes[candidates]).clip(max=len(cues) - 1)
            sentence_ids = self._ends.searchsorted(
                self.words.start[word_indices[candidates]]
            )
            pairs.append(
                (sentence_ids * len(cues) + cue_ids)[
                    cues[cue_ids] == hashes[candidates]
                ]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(cues), 1))

    def text_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        return (
            self.words.offsets.searchsorted(self._ends[sentence_ids], side="right") - 1
        )

    def span_of(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's code point span in its text, from first word to end punctuation."""
        words, end = self.words, self._ends[sentence_ids]
        start = words.start[
            words.start.searchsorted(np.append(0, self._ends)[sentence_ids])
        ]
        end = end + (words.data[end] != ord("\n"))
        byte_offsets = np.array([words.offsets[self.text_of(sentence_ids)], start, end])
        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_start, start, end = byte_offsets - continuation_bytes.searchsorted(
            byte_offsets
        )
        return start - text_start, end - text_start


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _noisy_or_hazard(
    log_odds: np.ndarray, doc_indices: np.ndarray, n_docs: int, leak: float
) -> np.ndarray:
    """Return -log P(not toxic) for each document, combining its sentences and the leak term."""
    return np.bincount(doc_indices, np.logaddexp(0, log_odds), n_docs) + np.logaddexp(
        0, leak
    )


def _score_texts(model: ToxicityModel, threshold: float, texts: pa.Array) -> dict:
    sentences = _Sentences(texts)
    sentence_ids, cue_ids = sentences.find(model.cues)
    run_starts, cue_counts = arrays.find_runs(sentence_ids)
    log_odds = _BIAS + np.bincount(
        arrays.segment_ids(cue_counts), model.weights[cue_ids]
    )
    sentence_ids, doc_indices = sentence_ids[run_starts], sentences.text_of(
        sentence_ids[run_starts]
    )
    doc_scores = -np.expm1(
        -_noisy_or_hazard(log_odds, doc_indices, len(texts), model.leak)
    )

    sentence_scores = _sigmoid(log_odds)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    is_flagged = (doc_scores[doc_indices] >= threshold) & (
        sentence_scores >= max_scores[doc_indices].clip(max=threshold)
    )
    start, end = sentences.span_of(sentence_ids[is_flagged])
    n_flagged = np.bincount(doc_indices[is_flagged], minlength=len(texts))
    return {
        "score": doc_scores,
        "sentences": arrays.build_list_array(
            n_flagged, start=start, end=end, score=sentence_scores[is_flagged]
        ),
    }


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample distinct texts with their `toxic` label and `draw`, a text hash scaled to [0, 1]."""
    sampled_labels_df = (
        labels.select("doc_id", F.col("toxic").try_cast("int").alias("toxic"))
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return checkpoint_to_storage(
        Corpus(docs)
        .rows.join(broadcast_if_small(sampled_labels_df, max_rows), "doc_id")
        .groupBy(F.make_valid_utf8(text_or_empty()).alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per chunk, overall and among toxic texts."""
    for chunk in arrays.iter_text_chunks(batches):
        sentences = _Sentences(chunk["text"])
        word_to_text = arrays.segment_ids(sentences.words.count)
        for word_indices, hashes in sentences.features():
            occurrences = pa.table(
                {"feature": hashes.view(np.int64), "text": word_to_text[word_indices]}
            )
            occurrences = occurrences.group_by(
                ["feature", "text"], use_threads=False
            ).aggregate([])
            occurrences = occurrences.append_column(
                "toxic", pc.take(chunk["toxic"], occurrences["text"])
            )
            counts = occurrences.group_by("feature", use_threads=False).aggregate(
                [("toxic", "count"), ("toxic", "sum")]
            )
            yield from counts.select(
                ["feature", "toxic_count", "toxic_sum"]
            ).to_batches()


def _select_features(sample_df: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most overrepresented in toxic texts, by G-test."""
    n_texts, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if not 0 < n_toxic < n_texts:
        return np.empty(0, np.uint64)
    base_rate = n_toxic / n_texts
    doc_freq = F.col("n")
    toxic_freq = F.col("toxic")

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    def g_statistic(toxic_count: Column, total: Column) -> Column:
        return g_term(toxic_count, total * base_rate) + g_term(
            total - toxic_count, total * (1 - base_rate)
        )

    top_features_df = (
        sample_df.mapInArrow(
            _count_features, "feature long, toxic_count long, toxic_sum long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic_count").alias("n"), F.sum("toxic_sum").alias("toxic"))
        .withColumn(
            "association",
            g_statistic(toxic_freq, doc_freq)
            + g_statistic(n_toxic - toxic_freq, n_texts - doc_freq),
        )
        .where(toxic_freq >= doc_freq * (base_rate + _MIN_STRENGTH * (1 - base_rate)))
        .where(F.col("association") >= _MIN_ASSOCIATION)
        .orderBy(F.desc("association"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _extract_selected_features(cues: np.ndarray, texts: pa.Array) -> dict:
    sentences = _Sentences(texts)
    sentence_ids, cue_ids = sentences.find(cues)
    lengths = np.bincount(sentences.text_of(sentence_ids), minlength=len(texts))
    return {
        "found": arrays.build_list_array(lengths, sentence=sentence_ids, cue=cue_ids)
    }


@dataclass(frozen=True, eq=False)
class _NoisyOr:
    """Training data and optimizer for the noisy-OR model.

    `toxic` holds each document's label and `document` holds each sentence's document index.
    `sentence` and `cue` hold the sentence id and cue id of each feature occurrence.
    """

    toxic: np.ndarray
    document: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    def gradient(self, weights: np.ndarray, leak: float) -> np.ndarray:
        """Return the negative log-likelihood gradient with respect to the weights, then the leak."""
        log_odds = _BIAS + np.bincount(
            self.sentence, weights[self.cue], len(self.document)
        )
        hazard = _noisy_or_hazard(log_odds, self.document, len(self.toxic), leak)
        grad_hazard = np.where(self.toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_log_odds = grad_hazard[self.document] * _sigmoid(log_odds)
        grad_weights = np.bincount(self.cue, grad_log_odds[self.sentence], len(weights))
        return np.append(grad_weights, grad_hazard.sum() * _sigmoid(leak))

    def fit(
        self, n_features: int, l1_penalty: float, steps: int = 400
    ) -> tuple[np.ndarray, float]:
        """Fit the weights and the leak using Adam with linear learning rate decay.

        Weights are constrained to be non-negative, so that one feature cannot cancel out another.
        """
        theta = np.append(np.zeros(n_features), -3.0)
        penalty = np.append(np.full(n_features, l1_penalty), 0)
        lower_bounds = np.append(np.zeros(n_features), -10.0)
        first_moment = np.zeros_like(theta)
        second_moment = np.zeros_like(theta)
        for step in range(steps):
            gradient = self.gradient(theta[:-1], theta[-1]) + penalty
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            theta -= (
                0.3
                * (1 - step / steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
            theta = np.maximum(theta, lower_bounds)
        return theta[:-1], float(theta[-1])
