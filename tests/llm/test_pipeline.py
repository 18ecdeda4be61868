"""End-to-end pipeline tests on a small corpus with rows for each stage to filter out."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    random_text,
    write_table,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
# Synthetic languages, each identified by its alphabet.
FIRST, SECOND = "abcdefg", "tuvwxyz"
QUESTION = random_text(20, 500, FIRST)


@pytest.fixture
def folder(tmp_path):
    write_table(tmp_path, "benchmark", item_id=pa.array([1]), text=[QUESTION])
    return tmp_path


def test_each_stage_drops_only_expected_rows(spark, folder, monkeypatch):
    clean_rows = [
        (n, random_text(100, n, lang), lang)
        for n, lang in enumerate([FIRST, SECOND] * 10)
    ]
    clean_rows += [
        (None, random_text(50, 50, FIRST), FIRST),
        (21, random_text(20_000, 51, SECOND), None),
    ]
    clean_rows += [(22, f"{random_text(500, 52, FIRST)} {QUESTION}", FIRST)]
    dropped_by_stage = [
        [(30, None, FIRST), (31, "", None), (32, "12 345 !!!", SECOND)],
        [clean_rows[0], (33, clean_rows[1][1].replace(" ", "", 3), SECOND)],
        [
            (34, clean_rows[2][1] + " abc", FIRST),
            (35, clean_rows[3][1].upper(), SECOND),
        ],
        [(36, f"{random_text(100, 53, FIRST)} {QUESTION}", FIRST)],
    ]
    docs = make_documents_df(
        spark, clean_rows + sum(dropped_by_stage, []), LABELLED_SCHEMA
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized_rows = corpus_pipeline.run(spark, str(folder)).collect()

    for stage_idx, input_df in enumerate(stage_inputs):
        assert input_df.dtypes == docs.dtypes
        assert_same_rows(
            input_df,
            make_documents_df(
                spark,
                clean_rows + sum(dropped_by_stage[stage_idx:], []),
                LABELLED_SCHEMA,
            ),
        )
    assert_same_rows(
        [row[:1] for row in tokenized_rows], [row[:1] for row in clean_rows]
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    docs = make_documents_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)], LABELLED_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(folder))
    assert_same_rows(filtered_df, docs.where("doc_id = 1"))


def test_empty_corpus_returns_empty_result(spark, folder):
    make_documents_df(spark, [], LABELLED_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
