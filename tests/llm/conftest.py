import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) rows, with more columns whose names might clash, in several partitions."""

    def make(rows, parts=3):
        rows = [(i, t, "keep", 1.5, "n") for i, t in rows]
        schema = "doc_id long, text string, keep string, component_id double, n_lines string"
        return spark.createDataFrame(rows, schema).repartition(parts)

    return make
