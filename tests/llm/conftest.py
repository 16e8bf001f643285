import pytest
from pyspark import cloudpickle

import salesmart.llm

cloudpickle.register_pickle_by_value(salesmart.llm)


@pytest.fixture
def docs(spark):
    """Make documents from (doc_id, text) rows, with a column that some operators add themselves."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
