"""Shared helpers for the streaming jobs: the file source, deduplication and query startup."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# State is never evicted, so keep it on disk in RocksDB and upload only the changelog after each micro-batch.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming job.

    With a trigger ``interval`` such as ``"1 minute"`` the job runs until stopped; otherwise it processes
    all available data and stops. ``state_partitions`` defaults to the session's shuffle partitions and
    cannot be changed after the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_review_stream(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by ``review_id``, however late a duplicate arrives. Only the ids are kept as state.

    Streaming deduplication shuffles before it drops any rows, so each Arrow batch is deduplicated first
    to keep a frequently redelivered review from skewing one task. Only the ids leave the JVM for this step.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    return reviews.filter(
        is_first_in_batch.asNondeterministic()("review_id")
    ).dropDuplicates(["review_id"])


def start_query(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``sink`` and checkpoints under ``path``."""
    spark = stream.sparkSession
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    )
    with _override_conf(spark, settings):
        return writer.option("checkpointLocation", f"{path}/checkpoint").start()


@contextlib.contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A query clones its session on start, so restoring it is safe."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
