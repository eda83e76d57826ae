import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_folder):
    """Return the directory of the generated 1,000-document dataset."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows):
    return {doc_id: row["text"] for doc_id, row in corpus_rows.items()}


@pytest.fixture(scope="session")
def corpus_labels(corpus):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    }
