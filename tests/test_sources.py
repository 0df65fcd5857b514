"""Sources and raw-zone sinks: JSON spools, JDBC dumps, snapshots, landing paths."""

from __future__ import annotations

import json
import os
import re

from riverbank.catalog import Lakehouse, normalise_path
from riverbank.operators.schema import customers_spec, stringify_columns
from riverbank.sinks.raw import sink_raw_landing
from riverbank.sources.snapshots import scan_snapshot


def test_snapshot_reads_only_the_newest_load(spark, scratch):
    lake = Lakehouse(scratch)
    path = lake.raw("postgres", "full_load", "financeiro.clientes")
    old = spark.createDataFrame([("1", "a", "x", "2024-01-01 00:00:00")], "cliente_id string, nome string, "
                                                                          "cidade string, modificado_em string")
    sink_raw_landing(old, path, "24-01-01-00-00-00-000000")
    sink_raw_landing(old.withColumn("nome", old.nome.substr(1, 0)), path, "24-01-02-00-00-00-000000")
    rows = scan_snapshot(spark, path, customers_spec()).collect()
    assert [(r["cliente_id"], r["nome"]) for r in rows] == [(1, "")]


def test_paths_have_no_doubled_slashes():
    assert normalise_path("s3a://lake//raw///api/") == "s3a://lake/raw/api/"
    assert Lakehouse("/tmp/x/").raw("/postgres/", "/cdc/") == "/tmp/x/raw/postgres/cdc"


def test_stringify_keeps_real_nulls(spark):
    df = spark.createDataFrame([(None, None, 2.0)], "a bigint, b timestamp, c double")
    assert [tuple(r) for r in stringify_columns(df).collect()] == [(None, None, "2.0")]
