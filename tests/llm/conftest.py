"""Shared data fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    return table(made_up.make_edge_case_documents(), made_up.EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table([], made_up.EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def documents(medium_data) -> dict[int, dict]:
    """Return the generated documents keyed by id, merged with their labels where available."""
    rows, labels = (
        pq.read_table(f"{medium_data}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    docs_by_id = {row["doc_id"]: row for row in rows}
    for label in labels:
        docs_by_id[label["doc_id"]].update(label)
    return docs_by_id
