"""Change ranking and merge for keyed replicas (SCD type 1, no history).

Merge rules of one batch, for the single winning change of each key:

=================  ======================================  ==================
winning operation  key in the replica                      key not in it
=================  ======================================  ==================
INSERT             ignored (or replaces, ``insert_updates``) row added
UPDATE             all columns replaced, NULLs included    row added
DELETE             the key's rows removed                  ignored
anything else      ignored                                 ignored
=================  ======================================  ==================

A NULL key never matches, so a NULL-key INSERT or UPDATE is always added.

Applying several batches in a fixed order (landed poll files, micro-batches)
is computed in one pass: per key, only the last UPDATE/DELETE and the first
INSERT after it decide the final row, so the result equals applying the
batches one after another without rewriting the replica once per batch.
All per-key work uses partial aggregation or a partial top-1 before the
shuffle, so one very hot key does not end up whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbank.operators.schema import OPERATION_COLUMN, TableSpec, conform_to_schema
from riverbank.session import ensure_checkpoint_dir

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def operation_rank(op: Column | str = OPERATION_COLUMN) -> Column:
    """Tie-break order of operations at one timestamp: DELETE > UPDATE > INSERT > others."""
    op = F.col(op) if isinstance(op, str) else op
    return F.when(op == DELETE, 3).when(op == UPDATE, 2).when(op == INSERT, 1).otherwise(0)


def typed_changes(changes: DataFrame, spec: TableSpec, markers: tuple[str, ...] | None = None) -> DataFrame:
    """All-text change rows typed as the replica by the strict text rules; extra columns pass through."""
    if markers is None:
        return conform_to_schema(changes, spec.schema)
    return conform_to_schema(changes, spec.schema, markers)


def change_ordering(spec: TableSpec, position: str | None = None) -> list[Column]:
    """Descending order that puts a key's winning change first.

    By log position when given; else latest timestamp (NULL last), then
    DELETE > UPDATE > INSERT > others, then greater values column by column
    (NULL lowest), then the operation text, so equal-ranked rows are identical.
    """
    order = [F.col(position).desc_nulls_last()] if position else []
    order += [F.col(spec.order).desc_nulls_last(), operation_rank().desc()]
    order += [F.col(c).desc_nulls_last() for c in spec.value_columns]
    order += [F.col(OPERATION_COLUMN).desc_nulls_last()]
    return order


def latest_per_key(changes: DataFrame, spec: TableSpec, position: str | None = None,
                   per: list[str] | None = None) -> DataFrame:
    """One winning change per key (NULL keys form one group), optionally per key and ``per`` columns.

    ``row_number() == 1`` lets Spark keep only each task's local top row per
    key before the shuffle, so a hot key costs one row per task, not all its rows.
    """
    partition = [spec.key] + (per or [])
    w = Window.partitionBy(*partition).orderBy(*change_ordering(spec, position))
    return changes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _values(spec: TableSpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.replica_columns])


def merge_decisions(winners: DataFrame, spec: TableSpec, poll: str | None = None,
                    insert_updates: bool = False) -> DataFrame:
    """Per non-NULL key: the last UPDATE/DELETE, whether any DELETE happened, the first INSERT after it.

    ``winners`` holds one change per key, or per key and ``poll`` when batches
    are applied in ``poll`` order. With ``insert_updates`` an INSERT acts as an UPDATE.
    """
    op = F.col(OPERATION_COLUMN)
    is_insert = op == INSERT
    is_update = (op == UPDATE) | is_insert if insert_updates else op == UPDATE
    is_decisive = is_update | (op == DELETE)
    if insert_updates:
        is_insert = F.lit(False)
    keyed = winners.where(F.col(spec.key).isNotNull())
    if poll is None:
        return keyed.select(
            F.col(spec.key),
            F.when(is_decisive, F.struct(F.lit(0).alias("p"), (op == DELETE).alias("is_delete"),
                                         _values(spec).alias("v"))).alias("decisive"),
            (op == DELETE).alias("any_delete"),
            F.when(is_insert, F.struct(F.lit(0).alias("p"), _values(spec).alias("v"))).alias("insert_after"),
        )
    last = keyed.groupBy(spec.key).agg(
        F.max(F.when(is_decisive, F.struct(F.col(poll).alias("p"), (op == DELETE).alias("is_delete"),
                                          _values(spec).alias("v")))).alias("decisive"),
        F.max((op == DELETE).cast("int")).alias("_deletes"),
    )
    inserts = keyed.where(is_insert).select(spec.key, F.col(poll).alias("_p"), _values(spec).alias("_v"))
    first_insert = (
        inserts.join(last.select(spec.key, F.col("decisive.p").alias("_after")), spec.key)
        .where(F.col("_after").isNull() | (F.col("_p") > F.col("_after")))
        .groupBy(spec.key)
        .agg(F.min(F.struct(F.col("_p").alias("p"), F.col("_v").alias("v"))).alias("insert_after"))
    )
    return last.join(first_insert, spec.key, "left").select(
        spec.key, "decisive", (F.col("_deletes") == 1).alias("any_delete"), "insert_after"
    )


def apply_decisions(target: DataFrame, decisions: DataFrame, added_null_keys: DataFrame,
                    spec: TableSpec) -> DataFrame:
    """Replica rows after the decisions: kept, replaced in place, removed, or added once per key."""
    cols = spec.replica_columns
    d = decisions.alias("d")
    decisive_update = F.col("decisive").isNotNull() & ~F.col("decisive.is_delete")
    replace_in_place = decisive_update & ~F.col("any_delete")
    keep = F.col("decisive").isNull()
    joined = target.join(
        d.withColumn("_matched", F.lit(True)), spec.key, "left"
    )
    kept = joined.where(F.col("_matched").isNull() | keep | replace_in_place).select(*[
        F.when(F.col("_matched").isNotNull() & replace_in_place, F.col(f"decisive.v.{c}")).otherwise(F.col(c)).alias(c)
        for c in cols
    ])
    present_single = F.when(decisive_update & F.col("any_delete"), F.col("decisive.v")).when(
        F.col("decisive.is_delete"), F.col("insert_after.v"))
    absent_single = F.when(F.col("decisive").isNull(), F.col("insert_after.v")).when(
        ~F.col("decisive.is_delete"), F.col("decisive.v")).otherwise(F.col("insert_after.v"))
    # Only the replica's keys are read again, so its rows pass through one join.
    present = target.select(spec.key).distinct().withColumn("_present", F.lit(True))
    added = decisions.join(present, spec.key, "left").select(
        F.when(F.col("_present"), present_single).otherwise(absent_single).alias("r")
    ).where(F.col("r").isNotNull()).select(*[F.col(f"r.{c}").alias(c) for c in cols])
    return kept.unionByName(added).unionByName(added_null_keys.select(*cols))


def null_key_additions(winners: DataFrame, spec: TableSpec) -> DataFrame:
    """NULL-key INSERT/UPDATE winners: they never match, so each is added."""
    return winners.where(F.col(spec.key).isNull() & F.col(OPERATION_COLUMN).isin(INSERT, UPDATE)).select(
        *spec.replica_columns)


def merge_changes(target: DataFrame, changes: DataFrame, spec: TableSpec, *, position: str | None = None,
                  poll: str | None = None, insert_updates: bool = False, ranked: bool = False) -> DataFrame:
    """Replica after applying typed ``changes``.

    One batch by default: each key's winner by ``position`` (log order) or by
    timestamp. With ``poll``, rows sharing a ``poll`` value form one batch and
    batches apply in ascending ``poll`` order, so a later batch wins whatever
    its timestamps. ``ranked`` says ``changes`` already holds one winner per
    key (and poll), as a replica's staged change log does, so no ranking runs.
    """
    # The ranking and the per-key decisions feed several branches of the merge;
    # checkpointing them (to the session's shared checkpoint folder) runs each once.
    ensure_checkpoint_dir(changes.sparkSession)
    if ranked:
        winners = changes
    else:
        winners = latest_per_key(changes, spec, position, per=[poll] if poll else None).checkpoint()
    decisions = merge_decisions(winners, spec, poll, insert_updates)
    if poll is not None:
        decisions = decisions.checkpoint()
    return apply_decisions(target, decisions, null_key_additions(winners, spec), spec)


# ---------------------------------------------------------------- audits


def _winner_struct(spec: TableSpec) -> Column:
    """Struct whose maximum is the winning change (same order as ``change_ordering`` without position)."""
    fields = [F.col(spec.order).alias("_ts"), operation_rank().alias("_op_rank")]
    fields += [F.col(c).alias(f"_v_{c}") for c in spec.value_columns]
    fields += [F.col(OPERATION_COLUMN).alias("_op")]
    return F.struct(*fields)


def deletes_overridden(changes: DataFrame, spec: TableSpec, file_col: str | None = None) -> DataFrame:
    """Keys with at least one DELETE whose winning change is not a DELETE.

    Such deletes carry no timestamp, rank last, and leave alive a key the
    source deleted. With ``file_col``, also tells whether a DELETE landed in a
    later poll than every other change of the key.
    """
    op = F.col(OPERATION_COLUMN)
    aggs = [F.max(_winner_struct(spec)).alias("w"), F.count_if(op == DELETE).alias("deletes")]
    if file_col:
        aggs += [F.max(F.when(op == DELETE, F.col(file_col))).alias("_del_file"),
                 F.max(F.when(op != DELETE, F.col(file_col))).alias("_other_file")]
    per_key = changes.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(*aggs)
    out = per_key.where((F.col("deletes") > 0) & (F.col("w._op") != DELETE)).select(
        spec.key,
        F.col("w._op").alias("winner_operacao"),
        F.col("w._ts").alias(f"winner_{spec.order}"),
        F.col("deletes"),
        *([F.coalesce(F.col("_del_file") > F.col("_other_file"), F.lit(False)).alias("delete_in_later_poll")]
          if file_col else []),
    )
    return out


def timestamp_ties(changes: DataFrame, spec: TableSpec, source: str) -> DataFrame:
    """Keys whose changes at their latest timestamp differ, so timestamp ranking alone cannot choose."""
    cols = spec.replica_columns + [OPERATION_COLUMN]
    rows = changes.where(F.col(spec.key).isNotNull() & F.col(spec.order).isNotNull()).select(*cols).distinct()
    per_stamp = rows.groupBy(spec.key, spec.order).agg(
        F.count(F.lit(1)).alias("tied"), F.array_sort(F.collect_set(OPERATION_COLUMN)).alias("operations"))
    latest = per_stamp.groupBy(spec.key).agg(
        F.max(F.struct(F.col(spec.order).alias("ts"), "tied", "operations")).alias("l"))
    return latest.where(F.col("l.tied") >= 2).select(
        F.lit(source).alias("source"),
        F.col(spec.key).cast("string").alias("key_value"),
        F.col("l.ts").alias(spec.order),
        F.col("l.tied").alias("tied"),
        F.col("l.operations").alias("operations"),
    )


def landing_lag(changes: DataFrame, spec: TableSpec, source: str, poll_interval_seconds: int = 600,
                file_col: str = "file_name") -> DataFrame:
    """Per poll file: how long after their commit time the changes landed.

    The landing time comes from the poll file name; a change is late when it
    landed more than one poll interval after its timestamp, so a later batch
    carries an older change (the case where arrival order overrides time order).
    """
    from riverbank.functions.text import poll_file_time

    landed = poll_file_time(F.col(file_col))
    lag = landed.cast("double") - F.col(spec.order).cast("double")
    return (
        changes.withColumn("_lag", lag)
        .groupBy(F.lit(source).alias("source"), F.col(file_col).alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count("_lag").alias("stamped"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > poll_interval_seconds).alias("late"),
        )
    )
