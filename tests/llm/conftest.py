import pytest


@pytest.fixture(autouse=True)
def few_partitions(configured):
    """Use few shuffle partitions, since the test corpora are tiny and still need to exhibit key skew."""
    configured({"spark.sql.shuffle.partitions": "4"})
