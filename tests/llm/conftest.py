"""Shared fixture: a small corpus whose rows the tests make up."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with the corpus columns and one clashing extra column."""
    def make(rows, langs=None, sources=None):
        data = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, "src0"), None if t is None else len(t), "x")
                for i, t in rows]
        return spark.createDataFrame(
            data, "doc_id bigint, text string, lang string, source string, n_chars bigint, size string")
    return make
