"""Helpers shared by the tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from (doc_id, text) pairs that a test made up."""
    def make(rows):
        return spark.createDataFrame([(i, text, None, "made up", len(text or "")) for i, text in rows], DOCUMENT)
    return make
