"""Incremental ledger: CSV exports streamed into bronze as they land, and on into the silver and gold months they change.

Each raw folder (``raw/<project>/extrato``, ``raw/<project>/fatura``) is a
checkpointed file stream. Bronze is the stream's Parquet file sink, whose
commit log records every file once, so a restarted job appends only files it
has not seen and never duplicates a line. A further stream follows the bronze
tables and hands each batch of new lines to a ``MonthlyLedger``. Without new
bronze rows it has no batch, and a run that stopped before gold was written has
not checkpointed its batch, so the next run repeats it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.catalog import Lakehouse, ensure_layer, point_table_at, table_location
from riverbank.functions.text import decoded_file_name
from riverbank.operators import ledger as L
from riverbank.operators import ledger_months as M
from riverbank.operators.schema import schema_as_strings
from riverbank.session import path_exists
from riverbank.sinks.tables import register_table
from riverbank.sources.csv_files import (
    CARD_SCHEMA,
    CSV_OPTIONS,
    SOURCE_FILE_COLUMN,
    STATEMENT_SCHEMA,
    ddl_schema,
    type_text_fields,
)
from riverbank.streaming.files import ANY_AGE


def _qualified_path(path: str) -> str:
    return path.rstrip("/") if "://" in path or path.startswith("file:") else "file:" + path.rstrip("/")


def _local_path(path: str) -> str:
    """A local path without its scheme, which may be written with one slash or three; other paths as they are."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


def start_csv_into_bronze(spark: SparkSession, lakehouse: Lakehouse, project: str, table: str, schema: str,
                          max_files_per_trigger: int | None = None):
    """Start appending every new CSV file of ``raw/<project>/<table>`` to its bronze file sink, exactly once.

    Returns the running streaming query; call ``register_bronze`` once it has terminated.
    """
    declared = ddl_schema(schema)
    reader = (
        spark.readStream.format("csv").options(**CSV_OPTIONS).option("header", "true")
        .option("recursiveFileLookup", "true").options(**ANY_AGE).schema(schema_as_strings(declared))
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(lakehouse.raw(project, table))
    fields = {f.name: F.col(f.name) for f in declared.fields}
    bronze = raw.select(*type_text_fields(fields, declared),
                        decoded_file_name(F.col("_metadata.file_name")).alias(SOURCE_FILE_COLUMN))
    name = f"{project}_{table}"
    return (
        bronze.writeStream.format("parquet")
        .option("path", lakehouse.table_path(lakehouse.bronze, name))
        .option("checkpointLocation", lakehouse.checkpoint("bronze", name))
        .trigger(availableNow=True)
        .start()
    )


def register_bronze(spark: SparkSession, lakehouse: Lakehouse, project: str, table: str, schema: str) -> str:
    """Point ``bronze.<project>_<table>`` at its file sink and drop cached file lists."""
    name = f"{project}_{table}"
    path = lakehouse.table_path(lakehouse.bronze, name)
    ensure_layer(spark, lakehouse.bronze, lakehouse.database_path(lakehouse.bronze))
    qualified = f"{lakehouse.bronze}.{name}"
    current = table_location(spark, qualified)
    if current is None or current.rstrip("/") != _qualified_path(path):
        point_table_at(spark, qualified, path, database_location=lakehouse.database_path(lakehouse.bronze),
                       schema=ddl_schema(f"{schema}, {SOURCE_FILE_COLUMN} string"))
    spark.catalog.refreshTable(qualified)
    return qualified


def stream_csv_into_bronze(spark: SparkSession, lakehouse: Lakehouse, project: str, table: str, schema: str,
                           max_files_per_trigger: int | None = None) -> str:
    """Append every new CSV file of ``raw/<project>/<table>`` to ``bronze.<project>_<table>``, exactly once."""
    start_csv_into_bronze(spark, lakehouse, project, table, schema, max_files_per_trigger).awaitTermination()
    return register_bronze(spark, lakehouse, project, table, schema)


class MonthlyLedger:
    """Silver and gold tables of one project, stored by month of the movement (column ``mes``).

    An update appends the silver rows that are new, compares the gold months that they may reach with what is
    stored, and replaces those that differ. The differences are written before gold is touched, so that an update
    that is repeated after a failure still reports all of them.
    """

    def __init__(self, spark: SparkSession, lakehouse: Lakehouse, project: str, statement: str, card: str, ledger: str):
        self.spark, self.lakehouse = spark, lakehouse
        self.checkpoint = lakehouse.checkpoint("months", project)
        text, day, number = "{} string", "{} date", "{} double"
        types = {"Data": day, "Data_Pgto": day, "Valor": number}

        def declared(columns: list[str]) -> str:
            return ", ".join(types.get(c, text).format(c) for c in columns + [M.MONTH])

        self.statement = (lakehouse.silver, f"{project}_{statement}", declared(L.STATEMENT_SILVER_COLUMNS))
        self.card = (lakehouse.silver, f"{project}_{card}", declared(L.CARD_SILVER_COLUMNS))
        self.gold = (lakehouse.gold, f"{project}_{ledger}", declared(L.GOLD_COLUMNS))

    def path(self, table: tuple[str, str, str]) -> str:
        """Folder of a table's months."""
        return f"{self.lakehouse.table_path(*table[:2])}/months"

    def read(self, table: tuple[str, str, str]) -> DataFrame:
        """A table's rows with their month; none before the first update."""
        path = self.path(table)
        return self.spark.read.schema(table[2]).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], table[2])

    def _differences_path(self, number: int) -> str:
        return f"{self.checkpoint}/differences/run={number}"

    def update(self, new_statement: DataFrame, new_card: DataFrame, number: int) -> None:
        """Take in new silver rows, which may repeat known ones. ``number`` counts the updates; repeating the last one is safe."""
        news = {self.statement: new_statement, self.card: new_card}
        months = {row[0] for rows in news.values() for row in rows.select(M.ledger_month()).distinct().collect()}  # bounded by the calendar
        for table, rows in news.items():
            stored = self.read(table)
            added = M.rows_to_add(rows.withColumn(M.MONTH, M.ledger_month()), stored.where(F.col(M.MONTH).isin(*months)))
            added.hint("rebalance", M.MONTH).write.mode("append").partitionBy(M.MONTH).parquet(self.path(table))
        statement, card = self.read(self.statement), self.read(self.card)
        cancelled = L.cancelled_bill_payments(statement, card).select("Identificador").distinct()

        def gold_of(chosen: set[str]) -> DataFrame:
            here = F.col(M.MONTH).isin(*chosen)
            kept, bought = L.without_ids(statement.where(here), cancelled), L.card_purchases(card.where(here))
            return kept.select(*L.GOLD_COLUMNS, M.MONTH).union(bought.select(*L.GOLD_COLUMNS, M.MONTH))

        differences = self._differences_path(number)
        if not path_exists(self.spark, f"{differences}/_SUCCESS"):
            months |= {row[0] for row in M.months_reached_by_cancellations(new_statement, new_card, statement, card).collect()}
            old = self.read(self.gold).where(F.col(M.MONTH).isin(*months))
            M.ledger_differences(old, gold_of(months)).write.mode("overwrite").parquet(differences)
        changed = {row[0] for row in self.spark.read.parquet(differences).select(M.ledger_month()).distinct().collect()}
        self._replace_gold_months(gold_of(changed), changed)

    def _replace_gold_months(self, rows: DataFrame, months: set[str]) -> None:
        path = self.path(self.gold)
        (rows.hint("rebalance", M.MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(M.MONTH).parquet(path))
        empty = self.spark.createDataFrame([], self.gold[2]).drop(M.MONTH)
        for month in months - {row[0] for row in rows.select(M.MONTH).distinct().collect()}:
            empty.write.mode("overwrite").parquet(f"{path}/{M.MONTH}={month}")  # the overwrite above passes over months without rows

    def differences(self, numbers: list[int]) -> DataFrame:
        """Ledger rows that these updates added or removed, with ``old_copies`` and ``new_copies``."""
        columns = self.gold[2].removesuffix(f", {M.MONTH} string") + ", old_copies bigint, new_copies bigint"
        runs = [self.spark.read.schema(columns).parquet(self._differences_path(n)).withColumn("run", F.lit(n)) for n in numbers]
        nothing = self.spark.createDataFrame([], columns + ", run int")
        return M.differences_over_runs(reduce(DataFrame.union, runs, nothing), "run")

    def register(self) -> None:
        """Tell the catalog the tables and their months."""
        for table in (self.statement, self.card, self.gold):
            layer, name = table[0], f"{table[0]}.{table[1]}"
            if _local_path(table_location(self.spark, name) or "") == _local_path(self.path(table)):
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
                self.spark.catalog.refreshTable(name)
            else:
                ensure_layer(self.spark, layer, self.lakehouse.database_path(layer))
                register_table(self.read(table), name, self.path(table), M.MONTH)


def update_ledger(spark: SparkSession, lakehouse: Lakehouse, project: str = "banco", max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring bronze, silver and gold up to date for newly landed files; returns the ledger rows that they add or remove.

    One row per distinct ledger row whose number of copies changed, with ``old_copies`` and ``new_copies``. Without new
    files nothing is written and no row returned. The statement and card streams are independent, so both run at once.
    """
    from riverbank.plans.ledger import CARD_TABLE, LEDGER_TABLE, STATEMENT_TABLE

    schemas = {STATEMENT_TABLE: STATEMENT_SCHEMA, CARD_TABLE: CARD_SCHEMA}
    queries = [start_csv_into_bronze(spark, lakehouse, project, t, schema, max_files_per_trigger) for t, schema in schemas.items()]
    for query in queries:
        query.awaitTermination()
    for t, schema in schemas.items():
        register_bronze(spark, lakehouse, project, t, schema)

    def follow(table: str) -> DataFrame:
        path = lakehouse.table_path(lakehouse.bronze, f"{project}_{table}")
        rows = spark.readStream.schema(f"{schemas[table]}, {SOURCE_FILE_COLUMN} string").options(**ANY_AGE).parquet(path)
        return rows.withColumn("bronze_table", F.lit(table))

    months = MonthlyLedger(spark, lakehouse, project, STATEMENT_TABLE, CARD_TABLE, LEDGER_TABLE)
    done = []

    def take_in(batch: DataFrame, number: int) -> None:
        statement = L.normalise_statement(batch.where(F.col("bronze_table") == STATEMENT_TABLE)).select(*L.STATEMENT_SILVER_COLUMNS)
        card = L.normalise_card(batch.where(F.col("bronze_table") == CARD_TABLE)).select(*L.CARD_SILVER_COLUMNS)
        months.update(statement, card, number)
        done.append(number)

    both = follow(STATEMENT_TABLE).unionByName(follow(CARD_TABLE), allowMissingColumns=True)
    both.writeStream.foreachBatch(take_in).option("checkpointLocation", months.checkpoint).trigger(availableNow=True).start().awaitTermination()
    months.register()
    return months.differences(done)


def stream_ledger_files(spark: SparkSession, lakehouse: Lakehouse, project: str = "banco",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """``update_ledger``, but returns the whole gold ledger."""
    from riverbank.plans.ledger import LEDGER_TABLE

    update_ledger(spark, lakehouse, project, max_files_per_trigger)
    return spark.table(f"{lakehouse.gold}.{project}_{LEDGER_TABLE}").select(*L.GOLD_COLUMNS)
