"""Fixtures for the generated test corpus."""

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the directory containing 1,000 generated documents, their labels and a benchmark."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    """Return the corpus documents keyed by doc_id."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
