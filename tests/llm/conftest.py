"""Shared document fixtures for the corpus tests."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    build_edge_case_rows,
)


@pytest.fixture
def numbered(table) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds documents from texts, using each text's index as its ``doc_id``."""
    return lambda texts: table(enumerate(texts), "doc_id bigint, text string")


@pytest.fixture
def awkward_docs(table) -> DataFrame:
    """Return the edge-case documents, with extra columns that each hold their own name."""
    return table(build_edge_case_rows(), DOCUMENT_SCHEMA).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture
def no_docs(table) -> DataFrame:
    return table([], DOCUMENT_SCHEMA)
