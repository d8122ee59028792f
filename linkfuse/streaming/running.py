"""Start a streaming job from its checkpoint, with its state split to fit the cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Parts that a stream's state is split into on a small cluster.
LEAST_STATE_PARTS = 16


def run_stream(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    """Run a stream over what has landed, or go on for ever unless ``once``."""
    writer = writer.option("checkpointLocation", checkpoint)
    handle = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        handle.awaitTermination()
    return handle


def state_parts(spark: SparkSession) -> int:
    """How many parts a new stream's state is split into: one a core, but no more than the shuffle partitions.

    Each micro-batch opens, commits and reports on every part, even one that it has no
    rows for, so needless parts soon cost more than the rows do.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism))


def run_stateful_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, once: bool, on_disk: bool = False) -> StreamingQuery:
    """Run a stream that keeps state, split into ``state_parts``.

    ``on_disk`` is for state that outgrows memory: RocksDB keeps it on the executors' disks.
    A stream that has a checkpoint goes on with its state as it was first split and stored.
    Joins and groups within a batch are split likewise.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_parts(spark))}
    if on_disk:
        settings["spark.sql.streaming.stateStore.providerClass"] = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    before = {name: spark.conf.get(name) for name in settings}
    try:  # a query keeps the settings that it was started under
        for name, value in settings.items():
            spark.conf.set(name, value)
        return run_stream(writer, checkpoint, once)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
