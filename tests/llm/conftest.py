from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts (ids count from 0) or (id, text) pairs."""
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string")
    return build
