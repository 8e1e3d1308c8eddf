"""Tables that the tests build for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def build(*rows):
        full = [(i, t, "x", 1, b"y") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, digest string, n int, sketch binary")
    return build
