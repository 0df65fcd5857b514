"""Structured Streaming over the replication-slot log as it lands.

``stream_slot_decode`` decodes new log lines into an append-only Parquet sink;
the file sink's own commit log makes each input line appear once, however
often the job stops and restarts. ``stream_log_into_replicas`` routes decoded
changes per source table and merges each table's winners (greatest log
position per key) into its replica within the same micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riverbank.operators.slot import decode_slot_changes, slot_row_changes, typed_log_changes
from riverbank.session import path_exists
from riverbank.streaming.files import ANY_AGE
from riverbank.streaming.replica import Replica, run_stream_into_replicas

SLOT_SCHEMA = T.StructType([
    T.StructField("lsn", T.StringType()),
    T.StructField("xid", T.LongType()),
    T.StructField("data", T.StringType()),
])


def read_slot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed slot-log files ``(lsn, xid, data)``."""
    reader = spark.readStream.format("parquet").schema(SLOT_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_slot_decode(stream: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Decode every available line into ``sink_path`` (append-only, exactly once), then read the sink back."""
    decoded = decode_slot_changes(slot_row_changes(stream))
    query = (
        decoded.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark = stream.sparkSession
    if not path_exists(spark, sink_path):  # no file has landed yet
        return spark.createDataFrame([], decoded.schema)
    return spark.read.schema(decoded.schema).parquet(sink_path)


def stream_log_into_replicas(stream: DataFrame, replicas: list[tuple[Replica, bool]], checkpoint: str) -> int:
    """Merge decoded log changes into each replica, ranked by log position, in checkpointed micro-batches.

    ``replicas`` pairs each replica with whether its change rows need a key.
    Returns the number of micro-batches run.
    """

    def batches_for(batch: DataFrame) -> list[tuple[Replica, DataFrame]]:
        decoded = decode_slot_changes(slot_row_changes(batch))
        return [(replica, typed_log_changes(decoded, replica.spec, require_key)) for replica, require_key in replicas]

    return run_stream_into_replicas(stream, checkpoint, batches_for, position="lsn_value")
