import pytest

from arrears.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def awkward_docs(spark):
    return materialize(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).repartition(3))
