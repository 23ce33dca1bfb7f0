from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"]) for row in rows)
