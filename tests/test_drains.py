"""Drains of a replication slot that deliver some lines again, run in any portions and again after being cut short."""

from __future__ import annotations

import glob
import shutil

import pytest

from riverbank.catalog import Lakehouse
from riverbank.plans.drains import land_drains, landed_changes

# Log lines made up for these tests: (drain, position, transaction, text).
LINES = [
    (1, "0/1", 1, "BEGIN 1"), (1, "0/2", 1, "table f.t: INSERT: id[integer]:1 name[text]:null"), (1, "0/2", 1, "table f.t: INSERT: id[integer]:2"),
    (1, "0/3", 1, 'table f."My Table": DELETE: id[integer]:1'), (1, "0/2", 1, "table f.t: INSERT: id[integer]:1 name[text]:null"),
    (2, "0/1", 1, "BEGIN 1"), (2, "0/2", 1, "table f.t: INSERT: id[integer]:1 name[text]:null"), (2, "0/FF", 2, "table f.t: UPDATE: id[integer]:1"),
    (3, "0/100", 3, "table f.t: TRUNCATE: (no-flags)"), (3, "0/FF", 2, "table f.t: UPDATE: id[integer]:1"), (4, "0/100", 3, "table f.t: TRUNCATE: (no-flags)"), (5, "0/101", 4, "COMMIT 4"),
]
LANDED = [
    (1, 1, 2, "f.t", "INSERT", {"id": "1", "name": None}), (1, 1, 2, "f.t", "INSERT", {"id": "2"}), (1, 1, 3, 'f."My Table"', "DELETE", {"id": "1"}),
    (2, 2, 255, "f.t", "UPDATE", {"id": "1"}), (3, 3, 256, "f.t", "TRUNCATE", {}),
]


def in_order(rows):
    return sorted((*row[:-1], sorted(row[-1].items())) for row in map(tuple, rows))


def land(spark, lakehouse, drains):
    rows = spark.createDataFrame([r for r in LINES if r[0] in drains], "drain_id long, lsn string, xid long, data string")
    return land_drains(rows, lakehouse)


@pytest.mark.parametrize("runs", [[(1, 2, 3, 4, 5)], [(1,), (2,), (3,), (4,), (5,)], [(1, 2), (1, 2), (3,), (2,), (4, 5), (1,)]])
def test_each_line_lands_once(spark, scratch, runs):
    folders = {}
    for drains in runs:
        folders |= land(spark, Lakehouse(scratch), drains)
    assert in_order(landed_changes(spark, folders).collect()) == in_order(LANDED)
    files = glob.glob(f"{scratch}/raw/postgres/cdc/*/part-*")
    land(spark, Lakehouse(scratch), (4, 5))
    assert glob.glob(f"{scratch}/raw/postgres/cdc/*/part-*") == files  # nothing new, nothing written


def test_a_drain_cut_short_is_completed(spark, scratch):
    lakehouse = Lakehouse(scratch)
    folders = land(spark, lakehouse, (1,))
    rows = spark.read.parquet(folders["f.t"])
    one = rows.where("_fields like '%2%'").collect()
    shutil.rmtree(folders["f.t"])  # as if only one of two files had been committed, and the other table not reached
    shutil.rmtree(folders['f."My Table"'])
    spark.createDataFrame(one, rows.schema).write.parquet(folders["f.t"])
    land(spark, lakehouse, (2,))
    land(spark, lakehouse, (1,))
    found = [r[1:] for r in map(tuple, landed_changes(spark, folders).collect())]
    assert in_order(found) == in_order([r[1:] for r in LANDED[:4]])


def test_nothing_drained(spark, scratch):
    assert land(spark, Lakehouse(scratch), ()) == {} and landed_changes(spark, {}).count() == 0
