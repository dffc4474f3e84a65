import pytest
from pyspark.sql import DataFrame

from epiframe.sources.workspace import materialize


@pytest.fixture(scope="session")
def documents(table):
    """Build a DataFrame from (doc_id, text) pairs and materialize it as three files."""

    def create_documents_df(records) -> DataFrame:
        return materialize(table("doc_id long, text string", *records).repartition(3))

    return create_documents_df
