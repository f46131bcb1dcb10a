import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS

# Synthetic edge-case rows to append to the sample tables.
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 900_000 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "labels": [
        {"doc_id": 900_000, "toxic": 0},
        {"doc_id": 900_001},
        {"doc_id": 999_999, "toxic": 1},
    ],
    "embeddings": [
        {"vec_id": 900_000 + 100 * i, "embedding": vector}
        for i, vector in enumerate(
            [None, [0.0] * 64, [None] * 64, [math.nan] * 64, *[[0.125] * 64] * 12]
        )
    ],
}


@pytest.fixture(scope="session")
def corpus(data_dir, tmp_path_factory):
    """Create a folder of sample tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return folder


@pytest.fixture(scope="session")
def empty_corpus(corpus, tmp_path_factory):
    """Create a folder of empty tables with the same schemas as ``corpus``."""
    folder = tmp_path_factory.mktemp("empty_corpus")
    for path in corpus.iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return folder
