"""Keyed replica tables kept current by checkpointed change streams.

A replica is one Parquet table, partitioned by a hash of the key. A batch of changes
rewrites only the buckets that hold its keys, by dynamic partition overwrite, so the
work of a batch grows with what it touches. Where the table format supports ``MERGE
INTO`` this is the place to use it instead.

Every bucket also holds one marker row, which names the last batch applied to it from
each stream. After a failure ``foreachBatch`` may repeat a batch of which some buckets
were already replaced: those are left as they are, and the others get it now. The
catalog knows the replica as a view without the markers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.catalog import Lakehouse, ensure_layer, layer_table_name
from riverbank.operators.changes import latest_per_key, merge_changes, typed_changes
from riverbank.operators.schema import TableSpec
from riverbank.session import ensure_checkpoint_dir, path_exists
from riverbank.streaming.files import ANY_AGE, few_listing_tasks

BUCKET, APPLIED = "key_bucket", "applied_batches"
POLL_COLUMN = "_poll"


class Replica:
    """One replica table: created from a dump, then kept current batch by batch.

    ``buckets`` counts when the replica is created; size it so that a bucket is a few hundred megabytes. Later runs
    read the number from the table.
    """

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse, spec: TableSpec, insert_updates: bool = False, buckets: int = 16):
        self.spark = spark
        self.spec = spec
        self.insert_updates = insert_updates
        self.buckets = buckets
        self.name = layer_table_name(lakehouse.bronze, spec.database, spec.table)
        self.path = lakehouse.table_path(lakehouse.bronze, spec.formatted)
        self._layer = (lakehouse.bronze, lakehouse.database_path(lakehouse.bronze))

    def exists(self) -> bool:
        """Whether the replica was created; the catalog is told again, as a new session's may not know it."""
        if not path_exists(self.spark, f"{self.path}/_SUCCESS"):
            return False
        self._register()
        return True

    def _register(self) -> None:
        ensure_layer(self.spark, *self._layer)
        columns = ", ".join(f"`{c}`" for c in self.spec.replica_columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM parquet.`{self.path}` WHERE {APPLIED} IS NULL")

    def _stored(self, spark: SparkSession) -> DataFrame:
        """Rows and markers. Data rows have no applied batches."""
        fields = [f for f in self.spec.schema.fields if f.name in self.spec.replica_columns]
        extra = [T.StructField(APPLIED, T.MapType(T.StringType(), T.LongType())), T.StructField(BUCKET, T.StringType())]
        return spark.read.schema(T.StructType(fields + extra)).parquet(self.path)

    def _bucket(self, buckets: int) -> Column:
        """Name of a key's bucket, such as ``3-of-16``; rows without a key share one."""
        return F.concat(F.pmod(F.xxhash64(self.spec.key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))

    def _write(self, rows: DataFrame, markers: DataFrame, mode: str) -> None:
        data = rows.select(*self.spec.replica_columns).withColumn(BUCKET, self._bucket(self.buckets))
        both = data.unionByName(markers, allowMissingColumns=True)
        both.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(BUCKET).parquet(self.path)

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """The replica's current rows."""
        return self._stored(spark or self.spark).where(F.col(APPLIED).isNull()).select(*self.spec.replica_columns)

    def bootstrap(self, rows: DataFrame) -> None:
        """Create or replace the replica with ``rows`` (typed replica columns). No batch counts as applied."""
        numbers = rows.sparkSession.range(self.buckets)
        name = F.concat(F.col("id").cast("string"), F.lit(f"-of-{self.buckets}"))
        self._write(rows, numbers.select(name.alias(BUCKET), F.create_map().cast("map<string,bigint>").alias(APPLIED)), "static")
        self._register()

    def apply(self, changes: DataFrame, stream: str, batch: int, *, position: str | None = None, poll: str | None = None) -> int:
        """Merge one batch of typed changes; returns the number of buckets rewritten.

        Each key's winner counts, by ``position`` or else by time; with ``poll``, one per key and poll in the order of polls.
        ``stream`` and the rising number ``batch`` tell whether a bucket already has the batch.
        """
        spark = changes.sparkSession
        ensure_checkpoint_dir(spark)
        stored = self._stored(spark)
        self.buckets = int(stored.select(BUCKET).first()[0].rpartition("-")[2])
        winners = latest_per_key(changes, self.spec, position, per=[poll] if poll else None)
        winners = winners.withColumn(BUCKET, self._bucket(self.buckets)).checkpoint()  # read several times
        touched = [row[0] for row in winners.select(BUCKET).distinct().collect()]  # no more than there are buckets
        markers = stored.where(F.col(BUCKET).isin(touched) & F.col(APPLIED).isNotNull()).select(BUCKET, APPLIED)
        lacks = F.coalesce(F.try_element_at(APPLIED, F.lit(stream)) < batch, F.lit(True))
        waiting = [row[0] for row in markers.where(lacks).select(BUCKET).collect()]
        if not waiting:
            return 0
        here = F.col(BUCKET).isin(waiting)
        target = stored.where(here & F.col(APPLIED).isNull()).select(*self.spec.replica_columns)
        merged = merge_changes(target, winners.where(here).drop(BUCKET), self.spec, poll=poll, insert_updates=self.insert_updates, ranked=True)
        others = F.map_filter(APPLIED, lambda name, _: name != stream)
        applied = F.map_concat(others, F.create_map(F.lit(stream), F.lit(batch).cast("bigint")))
        self._write(merged, markers.where(here).select(BUCKET, applied.alias(APPLIED)), "dynamic")
        return len(waiting)


def checkpoint_tag(checkpoint: str) -> str:
    """Short stable name of a stream checkpoint, used to tell streams apart."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def stream_change_files(spark: SparkSession, path: str, spec: TableSpec, *, file_format: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        poll_by_file: bool = False) -> DataFrame:
    """Streaming read of landed change files with the declared all-text schema.

    With ``poll_by_file`` each row carries its file's name as ``_poll``: poll
    files are named by landing time, so their names give arrival order.
    """
    reader = spark.readStream.format(file_format).schema(spec.text_schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    if poll_by_file:
        df = df.withColumn(POLL_COLUMN, F.col("_metadata.file_name"))
    return df


def run_stream_into_replicas(stream: DataFrame, checkpoint: str, batches_for: Callable[[DataFrame], list[tuple[Replica, DataFrame]]], *,
                             position: str | None = None, poll: str | None = None) -> int:
    """Apply every available change in checkpointed micro-batches, and wait; returns the number of micro-batches.

    ``batches_for`` gives the replicas to update from a micro-batch, each with its typed changes.
    """
    tag, done = checkpoint_tag(checkpoint), []

    def apply_batch(batch: DataFrame, number: int) -> None:
        updates = batches_for(batch)
        if len(updates) > 1:
            batch.persist()  # each replica reads it once
        try:
            for replica, changes in updates:
                replica.apply(changes, tag, number, position=position, poll=poll)
        finally:
            batch.unpersist()
        done.append(number)

    with few_listing_tasks(stream.sparkSession):
        query = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    return len(done)


def run_stream_into_replica(stream: DataFrame, replica: Replica, checkpoint: str, *, transform=None, position: str | None = None,
                            poll: str | None = None, markers: tuple[str, ...] | None = None) -> int:
    """``run_stream_into_replicas`` for one replica. ``transform`` may reshape each batch before typing."""

    def batches_for(batch: DataFrame) -> list[tuple[Replica, DataFrame]]:
        return [(replica, typed_changes(transform(batch) if transform else batch, replica.spec, markers))]

    return run_stream_into_replicas(stream, checkpoint, batches_for, position=position, poll=poll)
