"""Movements of the change log, each with its customer as they stood at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.functions.decoding import change_table, decoded_change
from riverbank.operators.changes import DELETE, INSERT, UPDATE
from riverbank.operators.history import TRUNCATE
from riverbank.operators.schema import OPERATION_COLUMN, typed_from_text
from riverbank.operators.slot import decode_slot_changes, slot_row_changes

CUSTOMER_KEY = "cliente_id"
FORMER_CUSTOMER = rf"^table \S+ UPDATE: old-key: {CUSTOMER_KEY}\[[^\]]*\]:(\S+)"


def _key(text: Column) -> Column:
    return typed_from_text(text, T.LongType(), markers=())


def customer_states(lines: DataFrame) -> DataFrame:
    """What log lines of the customers say: ``cliente_id`` and ``state`` (position, rank, name, city).

    States compare in the order in which they hold; on one position a deletion (rank 2) comes last. An UPDATE that
    changes the key deletes the former one. A TRUNCATE is a deletion without a key.
    """
    former = F.regexp_extract("data", FORMER_CUSTOMER, 1).alias("former")
    parsed = lines.select("lsn_value", former, F.inline(F.array(decoded_change("data"))))
    op, field = F.col(OPERATION_COLUMN), lambda name: F.try_element_at("fields", F.lit(name))
    key, old = _key(field(CUSTOMER_KEY)), _key(F.col("former"))

    def state(rank: Column, nome: Column, cidade: Column) -> Column:
        return F.struct(F.col("lsn_value"), rank.cast("int").alias("rank"), nome.alias("nome"), cidade.alias("cidade"))

    gone = state(F.lit(2), F.lit(None).cast("string"), F.lit(None).cast("string"))
    now = F.when(op.isin(INSERT, UPDATE), state((op == UPDATE).cast("int"), field("nome"), field("cidade"))).when(op.isin(DELETE, TRUNCATE), gone)
    said = F.array(F.struct(key.alias(CUSTOMER_KEY), now.alias("state")),
                   F.struct(old.alias(CUSTOMER_KEY), F.when(old.isNotNull() & ~old.eqNullSafe(key), gone).alias("state")))
    return parsed.select(op.alias("op"), F.inline(said)).where(
        F.col("state").isNotNull() & (F.col(CUSTOMER_KEY).isNotNull() | (F.col("op") == TRUNCATE))).drop("op")


def movement_facts(opening: DataFrame, slot: DataFrame, movements_table: str, customers_table: str, slices: int | None = None) -> DataFrame:
    """One row per logged INSERT of a movement, with the customer's name and city just before its log position.

    ``opening`` holds the customers before the log starts; of a repeated id the greatest name and city count. Redelivered
    lines count once. ``registered`` is false for movements without a customer id or whose customer did not exist.

    The log is cut into ``slices`` of equal length (four per shuffle partition by default). Each slice starts with the last
    state that earlier slices left of each customer, so a customer with a third of all movements is spread over all slices.
    """
    spark = slot.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    changes = slot_row_changes(slot)
    first, last = changes.agg(F.min("lsn_value"), F.max("lsn_value")).first()
    place = F.floor((F.col("lsn_value") - F.lit(first or 0)) / F.lit(float((last or 0) - (first or 0) + 1)) * slices).alias("slice")

    inserts = changes.where(change_table("data") == movements_table).dropDuplicates(["lsn_value", "xid", "data"])
    text = {name: F.try_element_at("fields", F.lit(name)) for name in ("id", "data_movimento", "valor", CUSTOMER_KEY)}
    moved = decode_slot_changes(inserts).where(F.col(OPERATION_COLUMN) == INSERT).select(
        place, F.col("lsn_value").alias("at"), "xid", *[text[c].alias(c) for c in ("id", "data_movimento", "valor")],
        _key(text[CUSTOMER_KEY]).alias(CUSTOMER_KEY))
    states = customer_states(changes.where(change_table("data") == customers_table)).select(
        F.col("state.lsn_value").alias("lsn_value"), CUSTOMER_KEY, "state").select(place, F.col("lsn_value").alias("at"), CUSTOMER_KEY, "state")
    known = opening.where(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY).agg(F.max("nome").alias("nome"), F.max("cidade").alias("cidade"))
    known = known.select(F.lit(-1).cast("bigint").alias("slice"), CUSTOMER_KEY, F.struct(
        F.lit(-1).cast("bigint").alias("lsn_value"), F.lit(0).alias("rank"), "nome", "cidade").alias("state"))

    # The last state in each slice, and from it what each slice starts with. Rows without a key stand for TRUNCATE.
    met = moved.select("slice", F.explode(F.array(F.col(CUSTOMER_KEY), F.lit(None).cast("bigint"))).alias(CUSTOMER_KEY)).distinct()
    left = states.drop("at").unionByName(known).unionByName(met, allowMissingColumns=True).groupBy("slice", CUSTOMER_KEY).agg(F.max("state").alias("state"))
    earlier = Window.partitionBy(CUSTOMER_KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.withColumn("state", F.max("state").over(earlier)).where((F.col("slice") >= 0) & F.col("state").isNotNull())

    events = (moved.withColumn("movement", F.lit(True)).unionByName(states, allowMissingColumns=True)
              .unionByName(carried.withColumn("at", F.lit(-1).cast("bigint")), allowMissingColumns=True))
    before = (Window.unboundedPreceding, -1)
    emptied = F.max(F.when(F.col(CUSTOMER_KEY).isNull(), F.col("state.lsn_value"))).over(Window.partitionBy("slice").orderBy("at").rangeBetween(*before))
    state = F.max("state").over(Window.partitionBy("slice", CUSTOMER_KEY).orderBy("at").rangeBetween(*before))
    lasting = F.col("found.lsn_value") > F.coalesce("emptied", F.lit(-2))
    registered = F.coalesce(F.col(CUSTOMER_KEY).isNotNull() & (F.col("found.rank") < 2) & lasting, F.lit(False))
    return events.withColumn("emptied", emptied).withColumn("found", state).where("movement").select(
        F.col("at").alias("lsn_value"), "xid", "id", "data_movimento", "valor", CUSTOMER_KEY, registered.alias("registered"),
        F.when(registered, F.col("found.nome")).alias("nome"), F.when(registered, F.col("found.cidade")).alias("cidade"))
