import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_documents(sample_folder) -> list[dict]:
    return pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
