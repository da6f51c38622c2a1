"""Tests for reading and writing files. The malformed values are synthetic."""

import datetime
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from platewise import storage
from platewise.jobs import load
from platewise.parallel import run_concurrently
from platewise.sources import basket_files, csv_tables
from platewise.sources.schemas import (
    BUSINESS_EXPORT_SCHEMA,
    REVIEW_EXPORT_SCHEMA,
    make_string_schema,
)
from tests.support import assert_same_rows, get_physical_plan, rows

EDGE_CASE_TEXTS = [
    'a "quoted", two-line\ntext',
    "windows\r\nbreak",
    "lone\rreturn",
    "\nleading and trailing\n",
    "  outer spaces  ",
    " ",
    "\ttab",
    "ends in a backslash\\",
    '\\"escaped\\", or not\\',
    '"',
    '""',
    "#no comment",
    "\ufeffmark 竹云 🍜",
    "null",
    "nul, \x00 and \x1a",
    "long " * 50_000,
]


def test_csv_round_trip_preserves_text(spark, table, tmp_path):
    records = [(text, str(i), text) for i, text in enumerate([*EDGE_CASE_TEXTS, None])]
    csv_tables.write_csv_table(
        table(records, "first string, key string, last string"), str(tmp_path / "csv")
    )
    assert_same_rows(
        csv_tables.read_csv_table(
            spark, str(tmp_path / "csv"), make_string_schema("key")
        ),
        records,
    )


def test_columns_resolve_by_name_and_malformed_values_become_null(spark, tmp_path):
    lines = [
        "member_since,extra,name,review_count,user_id",
        '2016-02-29,x," Al, ""B"" ", 7 ,u1',
        '2013-02-30,x,"",many,u2',
    ]
    (tmp_path / "users.csv").write_bytes("\r\n".join(lines).encode())
    users_df = load.load_users(
        spark, str(tmp_path / "users.csv"), str(tmp_path / "users")
    )
    assert rows(users_df) == [
        ("u1", ' Al, "B" ', 7, datetime.date(2016, 2, 29)),
        ("u2", None, None, None),
    ]


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "users.csv").write_text("user_id,name\nu1,Al\n")
    with pytest.raises(ValueError, match="review_count, member_since"):
        load.load_users(spark, str(tmp_path / "users.csv"), str(tmp_path / "users"))


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,name\n1,Al\n")
    (tmp_path / "b.csv").write_text("name,key\nBo,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_tables.read_csv_table(
            spark, str(tmp_path), make_string_schema("key")
        ).collect()


def test_shard_lines_are_numbered_in_file_order(spark, tmp_path):
    shards = {"b +.csv": ["C", "", "C"], "a.csv": ['"A, B"', "[A]"]}
    for name, lines in shards.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    lines = basket_files.read_basket_lines(
        spark, [str(tmp_path / name) for name in shards], numbered=True
    )
    expected = [(name, line) for name in sorted(shards) for line in shards[name]]
    assert rows(lines) == [
        (line_number, *line) for line_number, line in enumerate(expected, 1)
    ]


def test_city_filter_uses_partition_pruning(spark, table, tmp_path):
    cities = ["Toronto", "toronto", "Toronto ", "", "007", "Lévé/sur=Mer%", "x" * 300]
    baskets = [(city, "u1", ("A",)) for city in cities]
    path = str(tmp_path / "baskets")
    basket_files.write_city_baskets(
        table(baskets, "city string, user_id string, items array<string>"), path
    )
    city_df = basket_files.read_city_baskets(spark, path, "Toronto ")
    assert len(list(Path(path).glob("city_key=*"))) == len(cities)
    assert_same_rows(basket_files.read_city_baskets(spark, path), baskets)
    assert rows(city_df) == [("Toronto ", "u1", ("A",))]
    assert re.search(
        r"PartitionFilters: .*city_key#\d+ = Toronto-", get_physical_plan(city_df)
    )


def test_scratch_scope_deletes_temp_files_and_retains_kept_results(spark):
    with storage.scratch_scope(spark) as keep:
        (temp_df,) = run_concurrently(
            spark, lambda: storage.materialize(spark.range(3))
        )
        files = temp_df.inputFiles()
        retained_df = keep(temp_df)
    assert not any(storage.exists(spark, path) for path in files)
    assert retained_df.count() == 3


def test_casts_review_and_business_columns(table):
    reviews = [
        ("r1", "u", "b", " 4", "ok", "3", "NaN", "-1"),
        ("r2", None, "b", "five", None, "1.5", None, "0"),
    ]
    assert rows(csv_tables.cast_reviews(table(reviews, REVIEW_EXPORT_SCHEMA))) == [
        ("r1", "u", "b", 4.0, "ok", 3, None, -1, True),
        ("r2", None, "b", None, None, None, None, 0, False),
    ]
    businesses = [
        ("b1", "A", "Toronto", None, "43.5", "-7e1", "1"),
        ("b2", None, None, "Bars", "NaN", "west", "yes"),
    ]
    assert rows(
        csv_tables.cast_businesses(table(businesses, BUSINESS_EXPORT_SCHEMA))
    ) == [
        ("b1", "A", "Toronto", None, 43.5, -70.0, 1),
        ("b2", None, None, "Bars", None, None, None),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        storage.ensure_checkpoint_dir(spark).removeprefix("file:") in path
        for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_compressed_csv_round_trip_preserves_text(spark, table, tmp_path):
    texts_df = table(
        [(str(key), text) for key, text in enumerate(EDGE_CASE_TEXTS)],
        "id string, text string",
    )
    for name, compression in {"plain": None, "packed": "gzip"}.items():
        csv_tables.write_csv_table(texts_df, f"{tmp_path}/{name}", compression)
    assert {path.suffix for path in tmp_path.glob("packed/part-*")} == {".gz"}
    gzip_df, plain_df = (
        csv_tables.read_csv_table(spark, f"{tmp_path}/{subdir}", texts_df.schema)
        for subdir in ("packed", "plain")
    )
    assert_same_rows(gzip_df, plain_df)
