"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
