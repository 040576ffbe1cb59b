from __future__ import annotations

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, words bigint, hash string"


@pytest.fixture
def documents(spark):
    """Builds documents from texts or (doc_id, text, lang, source) rows, with columns
    whose names operators might use themselves."""

    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x") for r in full], DOCUMENT)

    return make


#: Made-up texts that are missing, empty, blank, short, repeated, very long or not ASCII.
ODD = [None, "", " \n\t", "one", "two words", "two words", "é ß 日本語 İ Σ", "long " * 30_000, "\x00\x1f\x85 a b"]
