"""Tests for boilerplate removal, checked against a pure-Python reference implementation."""

import collections
import random

import pytest

from platewise.llm import queries, queries_sql
from platewise.llm.boilerplate import remove_boilerplate
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan, rows

PAGES_SCHEMA = "source string, text string"


def remove_boilerplate_brute_force(pages, max_ratio, min_pages):
    """Yield the expected ``host, text, n_lines_removed`` for each ``host, text`` row."""
    pages_per_host = collections.Counter(host for host, _ in pages)
    keys_per_page = [
        {(host, line.strip(" \t\r")) for line in (text or "").split("\n")}
        for host, text in pages
    ]
    counts = collections.Counter(
        key
        for page_keys in keys_per_page
        for key in page_keys
        if key[0] is not None and key[1]
    )
    boilerplate = {
        key
        for key, count in counts.items()
        if count >= min_pages and count / pages_per_host[key[0]] > max_ratio
    }
    for host, text in pages:
        kept_lines = [
            line
            for line in (text or "").split("\n")
            if (host, line.strip(" \t\r")) not in boilerplate
        ]
        yield host, text and "\n".join(kept_lines), (text or "").count("\n") + 1 - len(
            kept_lines
        )


@pytest.mark.usefixtures("either_join")
def test_detects_boilerplate_per_host(table):
    rng = random.Random(1)

    def make_page(host):
        lines = [
            f"{rng.choice(['', ' '])}line {int(rng.paretovariate(0.7)) + len(host or '')}"
            for _ in range(4)
        ]
        return host, (
            rng.choice(["\n", "\r\n", "\n\n"]).join(lines)
            if rng.random() < 0.95
            else None
        )

    pages = [
        make_page(host)
        for host in ["large"] * 1_500
        + ["mid"] * 40
        + [""] * 9
        + ["tiny"] * 2
        + [None] * 30
    ]
    assert_same_rows(
        remove_boilerplate(table(pages, PAGES_SCHEMA), 0.1, 3),
        remove_boilerplate_brute_force(pages, 0.1, 3),
    )


def test_ratio_threshold_is_exclusive_and_lines_count_once_per_page(table):
    pages = [("a", "at\nat\nat\nover"), ("a", "at\nover"), ("a", "over"), ("a", None)]
    expected = [("a", "at\nat\nat", 1), ("a", "at", 1), ("a", "", 1), ("a", None, 0)]
    assert_same_rows(remove_boilerplate(table(pages, PAGES_SCHEMA), 0.5, 2), expected)


def test_duplicate_pages_count_once_when_count_copies_is_false(table):
    pages = [("a", "menu\ncopied")] * 50 + [("a", f"menu\nown {n}") for n in range(2)]
    cleaned = remove_boilerplate(table(pages, PAGES_SCHEMA), count_copies=False)
    assert rows(cleaned.groupBy("text").count()) == [
        ("copied", 50),
        ("own 0", 1),
        ("own 1", 1),
    ]


def test_removes_all_boilerplate_lines_from_very_long_pages(table):
    boilerplate = "\n".join(map(str, range(100_000)))
    cleaned = remove_boilerplate(
        table([("a", f"{boilerplate}\nown {n}") for n in range(3)], PAGES_SCHEMA)
    )
    assert rows(cleaned) == [("a", f"own {n}", 100_000) for n in range(3)]


def test_edge_case_rows_and_empty_input_are_unchanged(documents, odd_docs):
    assert_same_rows(remove_boilerplate(odd_docs).drop("n_lines_removed"), odd_docs)
    assert rows(remove_boilerplate(documents([]))) == []


def test_report_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    report = queries.documents_without_boilerplate(spark, data_dir)
    assert "Python" not in get_physical_plan(report)
    assert not report.filter("n_lines_removed > 0").isEmpty()
    assert_matches_sql(report, queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE, data_dir)
