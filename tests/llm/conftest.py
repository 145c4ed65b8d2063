import pytest

from tests.support import spark_settings


@pytest.fixture
def small_batches(spark):
    """Limit the Arrow batch size so even small inputs span many batches and blocks."""
    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2000"}):
        yield
