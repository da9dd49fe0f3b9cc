"""Sample corpus fixtures shared by the tests for the built-in jobs."""

import pyarrow.parquet as pq
import pytest

from tests.support import get_data_dir


@pytest.fixture(scope="session")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample):
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
