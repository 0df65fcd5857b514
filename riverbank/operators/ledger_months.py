"""The ledger kept by calendar month, so that new exports touch only the months they change.

Silver rows are distinct and never vanish, so new lines can only add some. Gold rows can
also go: a bill that arrives late cancels its month's payments, and with them every
statement row that shares their ids, in whatever month. As cancelled ids only become
more, those that new lines add are found from the new lines and the silver tables alone.
A run that was cut short can therefore repeat its work without knowing how far it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.functions.text import month_key
from riverbank.operators.ledger import GOLD_COLUMNS, cancelled_bill_payments

MONTH = "mes"
UNDATED = "undated"


def ledger_month(date: Column | str = "Data") -> Column:
    """Month (yyyy-MM) under which a movement is stored; movements without a date share one."""
    return F.coalesce(month_key(date), F.lit(UNDATED))


def rows_to_add(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` that ``stored`` lacks, NULL equal to NULL."""
    columns = new.columns
    both = new.withColumn("known", F.lit(False)).unionByName(stored.select(*columns).withColumn("known", F.lit(True)))
    return both.groupBy(*columns).agg(F.bool_or("known").alias("known")).where(~F.col("known")).select(*columns)


def months_reached_by_cancellations(new_statement: DataFrame, new_card: DataFrame, statement: DataFrame, card: DataFrame) -> DataFrame:
    """Months (``mes``) with statement rows that payments cancelled by new lines may remove.

    ``statement`` and ``card`` are the silver tables, the new rows included. The result may
    name months that stay as they are, never too few.
    """
    new = cancelled_bill_payments(new_statement, card).unionByName(cancelled_bill_payments(statement, new_card))
    every = cancelled_bill_payments(statement, card).select("Identificador", F.lit(False).alias("new"))
    ids = every.unionByName(new.select("Identificador", F.lit(True).alias("new"))).groupBy("Identificador").agg(F.bool_or("new").alias("new"))
    # NOT IN: the first cancelled id of all removes the rows without an id, and a NULL among the ids removes every row.
    first = ids.select(F.struct(
        F.coalesce(F.bool_or("new"), F.lit(False)).alias("any_new"),
        F.coalesce(F.bool_or(~F.col("new")), F.lit(False)).alias("any_old"),
        F.coalesce(F.bool_or(F.col("new") & F.col("Identificador").isNull()), F.lit(False)).alias("new_null"),
    )).scalar()
    sharing = statement.join(ids.where(F.col("new") & F.col("Identificador").isNotNull()), "Identificador", "left_semi")
    without_id = F.col("Identificador").isNull() & first["any_new"] & ~first["any_old"]
    return sharing.select(MONTH).union(statement.where(without_id | first["new_null"]).select(MONTH)).distinct()


def ledger_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ledger rows whose number of copies differs, with ``old_copies`` and ``new_copies``; NULL equals NULL."""
    both = old.select(*GOLD_COLUMNS, F.lit(1).alias("was"), F.lit(0).alias("is")).union(
        new.select(*GOLD_COLUMNS, F.lit(0).alias("was"), F.lit(1).alias("is")))
    copies = both.groupBy(*GOLD_COLUMNS).agg(F.sum("was").alias("old_copies"), F.sum("is").alias("new_copies"))
    return copies.where(F.col("old_copies") != F.col("new_copies"))


def differences_over_runs(differences: DataFrame, run: str) -> DataFrame:
    """The differences of several successive updates, numbered by column ``run``, as those of one."""
    copies = differences.groupBy(*GOLD_COLUMNS).agg(
        F.min_by("old_copies", run).alias("old_copies"), F.max_by("new_copies", run).alias("new_copies"))
    return copies.where(F.col("old_copies") != F.col("new_copies"))
