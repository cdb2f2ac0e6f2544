"""Fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    """Reduce the partition count, since task startup dominates the runtime on tiny tables."""
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.leafNodeDefaultParallelism", "3")


@pytest.fixture
def odd_docs(spark):
    """Return the edge-case documents with extra columns that collide with internal column names."""
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
