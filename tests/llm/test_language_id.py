"""Tests for language identification: error-correcting output codes, decoding and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tailwatch.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tailwatch.llm.queries import document_languages
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_results,
)

ADDED_COLUMNS = "lang_pred", "score", "ambiguous"
LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
# Synthetic languages, each identified by its alphabet.
ALPHABETS = ["abcde", "defgh", "ghijk", "klmno", "opqrs", "stuvw", "абвгд", "αβγδε"]


def run_language_id(spark, rows, model):
    return collect_results(
        identify_languages(make_documents_df(spark, rows), model), *ADDED_COLUMNS
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(40, n, ALPHABETS[n % 8]), ALPHABETS[n % 8]) for n in range(400)
    ]
    rows += [
        (None, None, "ghost"),
        (1, "12345", "ghost"),
        (2, random_text(9), None),
        rows[0],
    ]
    return fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("n_languages", [4, 6, 7, 50])
def test_decode_corrects_bit_errors(n_languages):
    codewords = build_codewords(n_languages)
    n_bits = codewords.shape[1]
    decoder = LanguageModel(
        [], codewords, *[None] * 3, np.full(codewords.shape, 1 / n_bits)
    )
    noisy_margins = 5.0 * codewords
    for row in noisy_margins:
        row[np.random.default_rng(0).choice(n_bits, n_bits // 7, replace=False)] *= -1
    assert decoder.decode(noisy_margins).argmax(axis=1).tolist() == list(
        range(n_languages)
    )


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    for weights, expected in ([0.5, 0.5], 1), ([0.9, 0.1], 0):
        decoder = LanguageModel([], codewords, *[None] * 3, np.array([weights] * 2))
        assert decoder.decode(margins).argmax() == expected


def test_predicts_from_full_text_and_flags_even_mix_as_ambiguous(spark, model):
    assert model.languages == sorted(ALPHABETS)
    texts = [random_text(15, 1000, alphabet).upper() for alphabet in ALPHABETS]
    texts += [f"{random_text(2000, 1, 'abcde')} {random_text(20_000, 2, 'stuvw')}"]
    texts += [f"{random_text(300, 3, 'abcde')} {random_text(300, 3, 'stuvw')}"]
    *unambiguous_rows, mixed_row = sorted(
        run_language_id(spark, enumerate(texts), model), key=lambda r: r["doc_id"]
    )
    assert [row["lang_pred"] for row in unambiguous_rows] == [*ALPHABETS, "stuvw"]
    assert mixed_row["ambiguous"] and not any(
        row["ambiguous"] for row in unambiguous_rows
    )


def test_edge_case_rows(spark, model):
    results = run_language_id(
        spark, [*EDGE_CASE_ROWS, (1, "12 — 34 €"), (2, "a")], model
    )
    assert (
        len(results) == len(EDGE_CASE_ROWS) + 2
        and run_language_id(spark, [], model) == []
    )
    for row in results:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ALPHABETS and 0 < row["score"] <= 1
        else:
            assert [row[name] for name in ADDED_COLUMNS] == ["und", 0, True]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ["und", 0, True]), ([(1, "abc", "xx")], ["xx", 1, False])],
)
def test_fewer_than_two_languages(spark, rows, expected):
    [row] = run_language_id(
        spark,
        [(1, "text")],
        fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA)),
    )
    assert [row[name] for name in ADDED_COLUMNS] == expected


def test_accuracy_on_held_out_documents(spark, corpus_dir, corpus_rows):
    results = document_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    is_correct = [
        row.lang_pred == corpus_rows[row.doc_id]["lang"]
        for row in results
        if row.held_out
    ]
    assert len(results) == len(corpus_rows) and np.mean(is_correct) > 0.98
    assert np.mean([row.ambiguous for row in results]) < 0.01
