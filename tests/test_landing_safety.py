"""Nothing that has landed is lost or doubled: tables in parts, old files, repeated drains, unusual names."""

from __future__ import annotations

import glob
import os
import time

import pytest

from riverbank.catalog import Lakehouse
from riverbank.functions.text import parse_long, parse_plain_double
from riverbank.plans import cdc
from riverbank.sinks.raw import land_once
from riverbank.sources.rest import page_fetcher
from riverbank.streaming.slot_stream import read_slot_stream, stream_slot_decode

TABLES = ("customer_dumps", "customer_changes", "transaction_dumps", "transaction_changes", "slot_changes")


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The smallest tables, each stored as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for table in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    "customer_replica_increment", "transaction_replica_increment", "customer_replica_from_log", "stream_slot_decode",
])
def test_tables_in_parts_give_the_same_result(spark, data_dir, split_tables, query):
    run = getattr(cdc, query)
    one, parts = (sorted(map(str, run(spark, folder).collect())) for folder in (f"{data_dir}/sf0.001", split_tables))
    assert one and one == parts


def _lines(spark, *data):
    return spark.createDataFrame([(f"0/{k + 1:X}", 1, line) for k, line in enumerate(data)], "lsn string, xid long, data string")


def test_a_file_with_an_old_date_is_read(spark, scratch):
    # log lines made up for this test
    log, sink, state = f"{scratch}/log", f"{scratch}/sink", f"{scratch}/state"
    for name, age in (("new", 0), ("old", 30)):
        before = set(glob.glob(f"{log}/*.parquet"))
        _lines(spark, f"table f.t: INSERT: name[text]:'{name}'").coalesce(1).write.mode("append").parquet(log)
        for file in set(glob.glob(f"{log}/*.parquet")) - before:
            os.utime(file, (time.time() - age * 86_400,) * 2)
        decoded = stream_slot_decode(read_slot_stream(spark, log), sink, state)
    assert sorted(r.fields["name"] for r in decoded.collect()) == ["new", "old"]


def test_a_repeated_drain_lands_once_and_quoted_tables_keep_their_rows(spark, scratch):
    # log lines made up for this test
    drain = _lines(spark, "table f.t: INSERT: id[integer]:1", 'table f."My Table": INSERT: id[integer]:2')
    lakehouse = Lakehouse(scratch)
    for _ in range(2):
        landed = cdc.land_slot_drain(drain, lakehouse, "drain-1")
    assert sorted((r.table_name, r.id) for r in landed.collect()) == [('f."My Table"', "2"), ("f.t", "1")]


def test_a_drain_cut_short_in_its_commit_is_landed_once_by_the_next_run(spark, scratch):
    rows = spark.range(3).repartition(3)
    for cut in (lambda folder: os.remove(f"{folder}/_SUCCESS"), lambda folder: [os.remove(f) for f in (f"{folder}/_SUCCESS", *glob.glob(f"{folder}/part-*")[:2])]):
        land_once(rows, f"{scratch}/drain")
        cut(f"{scratch}/drain")
        assert sorted(r.id for r in spark.read.parquet(land_once(rows, f"{scratch}/drain")).collect()) == [0, 1, 2]


def test_replication_without_changes_yet(spark, data_dir, scratch):
    lakehouse = Lakehouse(scratch)
    spark.read.parquet(f"{data_dir}/sf0.001/customer_dumps.parquet").drop("file_name").write.parquet(
        lakehouse.raw("postgres", "full_load", cdc.CUSTOMERS.table))
    assert [cdc.replicate_from_raw(spark, lakehouse, cdc.CUSTOMERS) for _ in range(2)] == ["bootstrap", "increment"]


def test_numbers_with_a_final_newline_are_no_numbers(spark):
    row = spark.createDataFrame([("250\n",)], "t string").select(parse_long("t"), parse_plain_double("t")).first()
    assert tuple(row) == (None, None)


def test_requests_of_one_page_are_paused_too():
    pages = page_fetcher(lambda url, offset, size: ("ok", '{"MRData": {"total": "1"}}'), pause=0.02)
    began = time.time()
    assert all(len(list(pages(str(k)))) == 1 for k in range(10))
    assert time.time() - began >= 0.2
