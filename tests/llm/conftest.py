"""Small made-up document tables for the corpus operators."""

import pytest

#: Columns that the operators use for their own results, which documents may have too.
EXTRA = ("lang", "source", "n_chars", "score", "n_tokens", "fingerprint", "key", "label", "_label")


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents, with further columns, from texts or pairs of id and text."""

    def make(rows):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        columns = ", ".join(f"{name} {'bigint' if name == 'n_chars' else 'string'}" for name in EXTRA)
        return spark.createDataFrame([(*pair, *[None] * len(EXTRA)) for pair in pairs],
                                     f"doc_id bigint, text string, {columns}")

    return make
