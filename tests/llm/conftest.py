"""Helpers for the tests of the text operators: small tables with chosen rows."""

from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    """Make a DataFrame from rows and a schema string, dealt over several partitions."""
    def make(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)
    return make
