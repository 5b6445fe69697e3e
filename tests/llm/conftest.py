"""Small document tables, also odd ones, for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a ``documents`` table from (doc_id, text, source) rows."""

    def build(rows):
        return spark.createDataFrame([(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows], DOCS)

    return build
