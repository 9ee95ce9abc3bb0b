from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows


@pytest.fixture
def odd_docs(spark):
    return create_documents_df(spark, make_edge_case_rows())


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Return a function that reads the rows of a sample table without Spark."""
    return lambda table_name: pq.read_table(
        Path(sample_dir, f"{table_name}.parquet")
    ).to_pylist()
