import pyarrow.parquet as pq
import pytest


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""

    def create_df(rows):
        rows_with_source = [(*row, "web")[:3] for row in rows]
        return spark.createDataFrame(
            rows_with_source, "doc_id long, text string, source string"
        ).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def sample_rows(sample):
    return lambda table_name: pq.read_table(
        f"{sample}/{table_name}.parquet"
    ).to_pylist()
