"""Fixtures that build document DataFrames."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    generate_text,
)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds documents from texts, with sequential ids and one language and source."""

    def build(texts, lang="en", source="site"):
        return table(
            [
                (doc_id, text, lang, source, len(text or ""))
                for doc_id, text in enumerate(texts)
            ],
            DOCUMENTS_SCHEMA,
        )

    return build


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds columns whose names collide with the operators' internal columns."""
    return lambda df: df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Document rows with edge-case and very long texts, a duplicate row, and a null in every column."""
    edge_cases = [
        (doc_id, text, "en", "site", 1)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 150_000)])
    ]
    duplicates = [(50, "this very row comes twice over", "en", "site", 30)] * 2
    nulls = [
        (None, "a row without an id", "en", "site", 19),
        (51, "nothing else known", None, None, None),
    ]
    return [*edge_cases, *duplicates, *nulls]


@pytest.fixture(scope="session")
def odd_docs(table, odd_rows, with_clashes):
    """The edge-case rows as a DataFrame, with extra columns whose names collide with internal ones."""
    return with_clashes(table(odd_rows, DOCUMENTS_SCHEMA))
