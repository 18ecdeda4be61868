"""Test the toxicity model trained on document labels: flagged sentences and held-out accuracy."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tailwatch.frames import create_local_df
from tailwatch.llm.queries import toxicity_scores
from tailwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_results,
    write_table,
)
from tests.support import assert_same_rows, data_dir

ADDED_COLUMNS = "score", "predicted", "sentences"
LABEL_SCHEMA = "doc_id long, toxic int"
# Insults made up for the test.
INSULTS = ["zorgle", "blätherix"]


def run_toxicity_scoring(spark, rows, model):
    return collect_results(
        score_toxicity(make_documents_df(spark, rows), model), *ADDED_COLUMNS
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = []
    labels = [(None, 1), (1, None), (2, 7), (4, 0), (901, 0), (907, 0), (5000, 1)]
    for n in range(300):
        sentences = [random_text(6, seed=(7 * n + k) % 97) for k in range(5)] + [
            f"number {n}"
        ]
        if n % 4 == 0:
            sentences[n % 5] += f" {INSULTS[n // 4 % 2]}"
        rows.append((n, ". ".join(sentences)))
        labels.append((n, int(n % 4 == 0)))
    return fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )


def test_locates_toxic_sentences_in_long_text(spark, model):
    clean_text = "İyi \U0001f600 day。" + ". ".join(
        random_text(6, seed) for seed in range(3000)
    )
    toxic_text = f"{clean_text}.  You «ZORGLE»! Fine.\nsuch blätherixes\nBye."
    toxic_row, clean_row = sorted(
        run_toxicity_scoring(spark, [(1, toxic_text), (2, clean_text)], model),
        key=lambda r: r["doc_id"],
    )
    assert (toxic_row["predicted"], clean_row["predicted"], clean_row["sentences"]) == (
        1,
        0,
        [],
    )
    flagged_sentences = [
        toxic_text[span["start"] : span["end"]] for span in toxic_row["sentences"]
    ]
    assert flagged_sentences == ["You «ZORGLE»!", "such blätherixes"]
    non_toxic_prob = np.prod(
        [1 - segment["score"] for segment in [clean_row, *toxic_row["sentences"]]]
    )
    assert toxic_row["score"] == pytest.approx(1 - non_toxic_prob)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    results = run_toxicity_scoring(spark, EDGE_CASE_ROWS, model)
    assert (
        len(results) == len(EDGE_CASE_ROWS)
        and run_toxicity_scoring(spark, [], model) == []
    )
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in results)


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    rows = [(1, "zorgle")]
    model = fit_toxicity_model(
        make_documents_df(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert [row["predicted"] for row in run_toxicity_scoring(spark, rows, model)] == [0]


def read_labels(folder):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pydict()
    return dict(zip(labels["doc_id"], labels["toxic"]))


def test_held_out_accuracy_and_recall_exceed_thresholds(spark):
    # The smaller corpus holds out only six toxic documents, too few for meaningful metrics.
    labels = read_labels(data_dir("sf0.1"))
    results = toxicity_scores(spark, data_dir("sf0.1")).collect()
    eval_rows = [row for row in results if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.96
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    labels = read_labels(corpus_dir)
    results = toxicity_scores(spark, corpus_dir).collect()
    held_out_ids = {row.doc_id for row in results if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in results if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in labels.items()
    ]
    write_table(tmp_path, "labels", doc_id=list(labels), toxic=flipped_labels)
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), results)
