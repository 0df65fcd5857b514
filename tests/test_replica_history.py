"""Row history from the change log and pruning of stored versions, on made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riverbank.operators.history import version_history
from riverbank.operators.schema import customers_spec
from riverbank.plans.replica_reports import keep_newest_versions

SPEC = customers_spec()


def customer(key, name):
    return f"cliente_id[bigint]:{key} nome[text]:'{name}' cidade[text]:null modificado_em[timestamp]:'2024-07-01 00:00:00'"


def test_versions_end_with_the_next_change_of_the_key(spark):
    table = "table financeiro.clientes:"
    lines = [
        ("0/10", f"{table} UPDATE: {customer(1, 'b')}"), ("0/10", f"{table} UPDATE: {customer(1, 'b')}"),
        ("0/20", f"{table} UPDATE: old-key: cliente_id[bigint]:1 new-tuple: {customer(9, 'c')}"), ("0/30", f"{table} INSERT: {customer(2, 'd')}"),
        ("0/40", f"{table} DELETE: cliente_id[bigint]:2"), ("0/50", f"{table} TRUNCATE: (no-flags)"), ("0/60", f"{table} INSERT: {customer(2, 'e')}"),
        ("0/70", "table financeiro.other: TRUNCATE: (no-flags)"), ("0/80", "COMMIT 5"), ("0/90", f"{table} DELETE: cliente_id[bigint]:404"),
    ]
    slot = spark.createDataFrame([(lsn, 5, data) for lsn, data in lines], "lsn string, xid bigint, data string")
    opening = spark.createDataFrame([(1, "a", None, None), (3, "z", None, None), (None, "n", None, None)], "cliente_id bigint, nome string, cidade string, modificado_em timestamp")
    rows = {(r.cliente_id, r.nome, r.valid_from_lsn, r.valid_to_lsn, r.ended_by) for r in version_history(opening, slot, SPEC).collect()}
    assert rows == {
        (1, "a", None, 0x10, "UPDATE"), (1, "b", 0x10, 0x20, "UPDATE"), (9, "c", 0x20, 0x50, "TRUNCATE"), (2, "d", 0x30, 0x40, "DELETE"),
        (3, "z", None, 0x50, "TRUNCATE"), (2, "e", 0x60, None, None),
    }


def test_only_the_newest_versions_stay(spark, scratch):
    for version in (1, 2, 10):
        spark.range(version).withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").saveAsTable("kept_versions")
    for _ in range(2):
        keep_newest_versions(spark, "kept_versions", 2)
        assert spark.table("kept_versions").groupBy("version").count().orderBy("version").collect() == [(2, 2), (10, 10)]
    folder = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + "/kept_versions"
    assert sorted(f for f in os.listdir(folder) if f.startswith("version")) == ["version=10", "version=2"]
