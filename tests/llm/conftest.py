import pytest
from pyspark.sql import functions as F


@pytest.fixture
def table(spark):
    """Build a small table, with a column that clashes with names the operators use."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema).withColumn("id", F.lit("x")).withColumn("score", F.lit(1))

    return build
