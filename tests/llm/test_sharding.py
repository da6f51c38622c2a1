"""Tests for the slot map: shard balance, versioning and data movement during rebalancing."""

import collections
import random
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from platewise.llm.queries import document_shards
from platewise.llm.sharding import (
    SlotMap,
    reassign_slots,
    rebalance_shards,
    record_size,
    records_to_move,
    with_positions,
    write_shards,
)
from tests.llm.corpus import generate_text, read_rows
from tests.support import assert_same_rows, override_conf, get_physical_plan, rows


def get_shard_sizes(assigned_df):
    """Return the size of each shard in bytes."""
    return [
        size
        for _, size in rows(
            assigned_df.groupBy("shard").agg(F.sum(record_size("text")))
        )
    ]


def assert_contiguous_positions(shard_positions):
    """Assert that the ``(shard, position)`` pairs are numbered consecutively from 0 within each shard."""
    row_counts = collections.Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, position)
        for shard in sorted(row_counts)
        for position in range(row_counts[shard])
    ]


@pytest.mark.parametrize(("before", "after"), [(8, 8), (8, 9), (8, 16), (8, 5)])
def test_resharding_moves_near_minimal_data(before, after):
    rng = random.Random(1)
    slot_sizes = [rng.choice([0, rng.randrange(1, 5_000)]) for _ in range(4_096)]
    old_assignment = reassign_slots([-1] * len(slot_sizes), slot_sizes, before)
    new_assignment = reassign_slots(old_assignment, slot_sizes, after)
    shard_sizes = [
        sum(
            size for size, shard in zip(slot_sizes, new_assignment) if shard == shard_id
        )
        for shard_id in range(after)
    ]
    assert sum(shard_sizes) == sum(slot_sizes)
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    moved_bytes = sum(
        size
        for size, source, target in zip(slot_sizes, old_assignment, new_assignment)
        if source != target
    )
    assert moved_bytes <= 1.05 * sum(slot_sizes) * abs(after - before) / max(
        before, after
    )


def test_each_rebalance_persists_new_version(spark, documents, tmp_path):
    docs = documents(
        [generate_text(seed % 900, 5 + seed % 300) for seed in range(1_000)]
    )
    map_dir = str(tmp_path / "map")
    map_v1 = rebalance_shards(docs, map_dir, 4)
    map_v2 = rebalance_shards(docs, map_dir, 5)
    assert (map_v1.version, map_v2.version) == (1, 2)
    assert (SlotMap.load(spark, map_dir, 1), SlotMap.load(spark, map_dir)) == (
        map_v1,
        map_v2,
    )
    assert map_v2.assign(docs).select("text", "shard").distinct().count() == 900

    write_shards(docs, map_v2, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df, map_v2.assign(docs))
    sizes = get_shard_sizes(written_df)
    assert len(sizes) == 5
    assert max(sizes) < 1.01 * min(sizes)
    assert sum(get_shard_sizes(records_to_move(docs, map_v1, map_v2))) == pytest.approx(
        sum(sizes) / 5, rel=0.05
    )


def test_hot_key_larger_than_shard_is_spread_across_shards(spark, documents, tmp_path):
    docs = documents([generate_text(min(seed, 600), 20) for seed in range(900)])
    slot_map = rebalance_shards(docs, str(tmp_path), 8)
    sizes = get_shard_sizes(SlotMap.load(spark, str(tmp_path)).assign(docs))
    assert len(slot_map.scattered) == 1
    assert max(sizes) < 1.05 * min(sizes)


def test_edge_case_rows_get_positions_and_preserve_columns(odd_docs, tmp_path):
    slot_map = rebalance_shards(odd_docs, str(tmp_path), 3)
    positioned_df = with_positions(slot_map.assign(odd_docs), slot_map)
    assert_same_rows(positioned_df.drop("virtual_slot", "shard", "position"), odd_docs)
    assert_contiguous_positions(rows(positioned_df.select("shard", "position")))


def test_null_ids_are_numbered_without_partition_skew(spark, documents, tmp_path):
    docs = documents([generate_text(seed, 5) for seed in range(800)]).withColumn(
        "doc_id", lit(None).cast("long")
    )
    slot_map = rebalance_shards(docs, str(tmp_path), 1)
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        positioned_rows = rows(
            with_positions(slot_map.assign(docs), slot_map).select(
                "shard", "position", spark_partition_id()
            )
        )
    assert_contiguous_positions(
        [(shard, position) for shard, position, _ in positioned_rows]
    )
    assert (
        max(
            collections.Counter(
                partition_id for *_, partition_id in positioned_rows
            ).values()
        )
        < 200
    )


def test_empty_input_produces_uniform_slot_map(documents, tmp_path):
    slot_map = rebalance_shards(documents([]), str(tmp_path), 4, n_slots=64)
    assert collections.Counter(slot_map.shards) == dict.fromkeys(range(4), 16)
    assert rows(with_positions(slot_map.assign(documents([])), slot_map)) == []


def test_report_balances_eight_shards_without_python_udfs(spark, data_dir):
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(data_dir, "documents")
    }
    report = document_shards(spark, data_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows(
        report.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_contiguous_positions(rows(report.select("shard", "slot")))
    sizes = dict(rows(report.groupBy("shard").sum("size")))
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=0.01
    )
    assert "Python" not in get_physical_plan(report)
