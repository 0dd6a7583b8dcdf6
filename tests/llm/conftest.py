import pytest


@pytest.fixture()
def many_tasks(spark):
    """Keeps small shuffles in as many tasks as a large table has, so that ranges end within groups."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)
