"""Fixtures for the corpus operator tests."""

import pytest

from hirelake.llm import linking


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark, salting_spark):
    """Reduce shuffle partitions: these jobs write many small intermediate results, so runtime scales with file count."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    for session in (spark, salting_spark):
        session.conf.set(conf_key, "3")
    yield
    for session in (spark, salting_spark):
        session.conf.set(conf_key, original_value)


@pytest.fixture
def tiled_members(monkeypatch) -> list[int]:
    """Record the output row count of each ``deal_into_tiles`` call, which tiles large groups for pairwise comparison."""
    row_counts = []
    original_fn = linking.deal_into_tiles

    def tiling_spy(*args):
        tiles = original_fn(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(linking, "deal_into_tiles", tiling_spy)
    return row_counts
