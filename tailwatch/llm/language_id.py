"""Identify languages with error-correcting output codes.

Each language has a codeword. For each bit, a naive Bayes classifier over hashed byte n-grams
separates the languages with a 1 from those with a 0. A text is assigned the language whose codeword
has the lowest loss against the bit margins, each bit weighted by its reliability for that language
(Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding", 2008).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwatch.errors import InvalidInputError
from tailwatch.llm import arrays
from tailwatch.llm.corpus import Corpus, with_arrow_text_columns

UNDETERMINED = "und"

_NGRAM_ORDERS = 2, 4
_HASH_BITS = 17
_N_BUCKETS = 1 << _HASH_BITS
# Together with the bucket count, this bounds the collected counts and the model size (40 MB).
_MAX_LANGUAGES = 200
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Weight of the all-language background distribution mixed into each language's n-gram distribution.
_SMOOTHING = 0.02
# Pseudo-count of zero-weight n-grams added to every text, which lowers confidence on short texts.
_NEUTRAL_NGRAMS = 10
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.where(arrays.IS_LETTER, np.arange(256), _SPACE).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Codewords of +1 and -1, and the binary classifiers that predict their bits."""

    languages: list[str]
    code: np.ndarray
    ngram_weights: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities by loss-weighted decoding."""
        loss = np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        loss += np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        # Codewords differ in about half of their bits, so twice the mean loss is a log-odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or the best of 100 random codes for many."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        split_masks = np.arange(1, 2**n_languages // 2)
        return 2 * (split_masks >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    codes = [rng.permuted(balanced_code, axis=0) for _ in range(100)]
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def fit_language_model(
    docs: DataFrame, max_calibration_rows: int = 20_000
) -> LanguageModel:
    """Train on `text` and `lang`, ignoring rows where either is null or the text has no letters.

    N-grams are counted over all rows. Each bit's scale and reliability are estimated from a sample
    of at most `max_calibration_rows` distinct texts, stratified equally by language. If there are
    no usable rows, the model has no languages.
    """
    labelled = Corpus(docs, "lang").rows.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise InvalidInputError(f"lang has more than {_MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    code = build_codewords(len(doc_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, np.empty((0, _N_BUCKETS)), *np.empty((2, 0)), code
        )
    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    labelled = labelled.select("text", language_index.cast("int").alias("language"))

    weights = _fit_ngram_weights(labelled, code)
    rows_per_language = max_calibration_rows / len(languages)
    fractions = [rows_per_language / doc_counts[name] for name in languages]
    labels, raw_scores = _sample_calibration_data(
        labelled, weights, fractions, max_calibration_rows
    )
    scale, bias = _fit_calibration(raw_scores, code[labels])
    n_correct = np.ones(code.shape)
    np.add.at(n_correct, labels, (raw_scores * scale + bias) * code[labels] > 0)
    return LanguageModel(
        languages,
        code,
        weights,
        scale,
        bias,
        n_correct / n_correct.sum(1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous`, using only each row's full text.

    A text is ambiguous if its top score exceeds the second best by less than `min_lead`; exact ties
    go to the first language by name. Text that is null or has no letters is `und`, ambiguous and
    scores 0, as is all text if the model has no languages. Rows are processed independently, so
    null or duplicate ids and empty tables pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict:
        model = broadcast_model.value
        probabilities = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            margins = (
                _mean_ngram_weights(texts, model.ngram_weights) * model.scale
                + model.bias
            )
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
            probabilities[:, 2:] = model.decode(margins) * has_letter[:, None]
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        names = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
        return {
            "lang_pred": names.take(probabilities.argmax(axis=1)),
            "score": best,
            "ambiguous": (best == 0) | (best - second_best < min_lead),
        }

    corpus = Corpus(docs)
    schema = "lang_pred string, score double, ambiguous boolean"
    predictions = with_arrow_text_columns(corpus.rows, predict, schema)
    return corpus.result(predictions, "lang_pred", "score", "ambiguous")


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket at each position (one row per n-gram order) and the text offsets.

    Texts are lower-cased, and each run of ASCII non-letters is collapsed to one space. N-grams that
    would cross into the next text go to bucket 0, which has zero weight.
    """
    space_padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = arrays.to_bytes(space_padded)
    data = arrays.translate(data, _LETTER_OR_SPACE)
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    offsets = arrays.lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )
    zero_padded = np.concatenate([data[keep_mask], np.zeros(3, np.uint8)])
    byte_windows = np.ndarray(offsets[-1], "<u4", zero_padded, strides=(1,)).copy()
    buckets = np.empty((len(_NGRAM_ORDERS), len(byte_windows)), np.intp)
    for row, order in zip(buckets, _NGRAM_ORDERS):
        ngram = byte_windows & np.uint32(256**order - 1)
        row[:] = ngram * np.uint32(0x9E3779B1) >> np.uint32(32 - _HASH_BITS)
        for offset_from_end in range(1, order):
            row[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = 0
    return buckets, offsets


def _mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight of each text, with one column per bit."""
    buckets, offsets = _hash_ngrams(texts)
    sums = np.zeros((len(weights), len(texts)))
    for bit_sums, bit_weights in zip(sums, weights):
        ngram_weights = bit_weights.take(buckets, mode="wrap")
        bit_sums += np.add.reduceat(ngram_weights, offsets[:-1], axis=1).sum(axis=0)
    return (sums / (np.diff(offsets) * len(_NGRAM_ORDERS) + _NEUTRAL_NGRAMS)).T


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for chunk in arrays.iter_text_chunks(batches):
        for language in chunk["language"].unique():
            buckets, _ = _hash_ngrams(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            )
            counts[language.as_py()] += np.bincount(
                buckets.ravel(), minlength=_N_BUCKETS
            )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts[1:]) + 1
        yield pa.record_batch(
            {"cell": language * _N_BUCKETS + nonzero, "n": bucket_counts[nonzero]}
        )


def _fit_ngram_weights(labelled: DataFrame, code: np.ndarray) -> np.ndarray:
    """Compute each bucket's log frequency ratio between the +1 and -1 languages of each bit."""
    cell_counts = (
        labelled.mapInArrow(_count_ngrams, "cell long, n long").groupBy("cell").sum("n")
    )
    flat_indices, totals = (
        column.to_numpy() for column in cell_counts.toArrow().columns
    )
    counts = np.zeros((len(code), _N_BUCKETS))
    counts.ravel()[flat_indices] = totals
    frequency = counts / counts.sum(axis=1, keepdims=True)
    smoothing = _SMOOTHING * frequency.mean(axis=0) + 1 / counts.sum()

    def log_mean_frequency(class_mask: np.ndarray) -> np.ndarray:
        return np.log((class_mask / class_mask.sum(axis=0)).T @ frequency + smoothing)

    return (log_mean_frequency(code > 0) - log_mean_frequency(code < 0)).astype(
        np.float32
    )


def _sample_calibration_data(
    labelled: DataFrame, weights: np.ndarray, fractions: list[float], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_weights = labelled.sparkSession.sparkContext.broadcast(weights)
    hashed = labelled.withColumn("draw", F.xxhash64("text", "language") / 2.0**64 + 0.5)
    scored = with_arrow_text_columns(
        hashed.where(F.col("draw") < F.get(F.lit(fractions), "language")),
        lambda texts: {
            "evidence": list(_mean_ngram_weights(texts, broadcast_weights.value))
        },
        "evidence array<double>",
    )
    sample = (
        scored.drop("text")
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    raw_scores = pc.list_flatten(sample["evidence"]).to_numpy()
    return sample["language"].to_numpy(), raw_scores.reshape(-1, len(weights))


def _fit_calibration(
    raw_scores: np.ndarray, target_bits: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit the scale and bias that map each bit's raw score to log-odds, using Newton's method."""
    params = np.zeros((target_bits.shape[1], 2))
    for theta, scores, signs in zip(params, raw_scores.T, target_bits.T):
        signed_features = np.column_stack([scores * signs, signs])
        for _ in range(25):
            error_prob = np.exp(-np.logaddexp(0, signed_features @ theta))
            hessian = signed_features.T * (
                error_prob * (1 - error_prob)
            ) @ signed_features + ridge * np.eye(2)
            theta += np.linalg.solve(
                hessian, error_prob @ signed_features - ridge * theta
            )
    return params.T
