"""Ledger layers: worked rows, NOT IN edge cases, and brute-force comparison on the odd tables."""

from __future__ import annotations

import os
from datetime import date

import pytest

from riverbank.catalog import Lakehouse
from riverbank.operators import ledger as L
from riverbank.plans import ledger as P
from riverbank.sources.csv_files import CARD_SCHEMA, STATEMENT_SCHEMA, parse_csv_lines
from tests import models as M

# Made-up bank exports for the test.
STATEMENT = [
    "Data,Valor,Identificador,Descricao",
    "01/03/2024,3000.00,t1,Pix recebido - ANA LIMA - 123",
    "01/03/2024,3000.00,t1,Pix recebido - ANA LIMA - 123",
    "05/03/2024,-40.00,t2,Compra - 99 Taxi - Centro",
    "15/03/2024,-130.00,t3,Pagamento de fatura",
    "15/04/2024,-80.00,t4,Pagamento de fatura",
    "31/02/2024,0.00,t5,Ajuste",
]
CARD = [
    "date,title,amount",
    "2024-02-20,Loja Azul - Parcela 1/3,100.00",
    "2024-02-21,Padaria,25.00",
    "2024-02-21,Padaria,25.00",
    "2024-02-22,Estorno - Loja Azul,-20.00",
    "2024-02-15,Pagamento recebido,-500.00",
    "2024-02-23,,9.00",
]


def lines_df(spark, file_name, lines):
    return spark.createDataFrame([(file_name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def frames(spark, statement=STATEMENT, card=CARD):
    s = L.normalise_statement(parse_csv_lines(lines_df(spark, "conta-1/statement.csv", statement), STATEMENT_SCHEMA))
    c = L.normalise_card(parse_csv_lines(lines_df(spark, "conta-1/Fatura_2024-03-15.csv", card), CARD_SCHEMA))
    return s, c


def test_silver_and_gold_worked_rows(spark):
    s, c = frames(spark)
    assert s.count() == 5 and c.count() == 5
    gold = {tuple(r) for r in L.build_gold_ledger(s, c).collect()}
    assert gold == {
        (date(2024, 3, 1), date(2024, 3, 1), "Debito", "ANA LIMA ", "RECEBIDO", 3000.0),
        (date(2024, 3, 5), date(2024, 3, 5), "Debito", "Centro", "PAGO", -40.0),
        (date(2024, 4, 15), date(2024, 4, 15), "Debito", "", "PAGO", -80.0),
        (None, None, "Debito", "", "RECEBIDO", 0.0),
        (date(2024, 2, 20), date(2024, 3, 15), "Credito", "Loja Azul", "PAGO", -100.0),
        (date(2024, 2, 21), date(2024, 3, 15), "Credito", "Padaria", "PAGO", -25.0),
        (date(2024, 2, 22), date(2024, 3, 15), "Credito", "Estorno", "PAGO", 20.0),
    }


def test_not_in_semantics(spark):
    blank_t3 = [line.replace(",t3,", ",,") for line in STATEMENT]
    s, c = frames(spark, statement=blank_t3)
    assert L.build_gold_ledger(s, c).count() == 3  # a NULL id among the cancelled payments removes every statement row
    assert L.build_gold_ledger(s, c, null_aware=False).count() == 8  # NULLs among them remove nothing
    blank_t2 = [line.replace(",t2,", ",,") for line in STATEMENT]
    s, c = frames(spark, statement=blank_t2)
    assert L.build_gold_ledger(s, c).count() == 6  # the NULL-id row goes with NOT IN
    s, c = frames(spark, card=CARD[:1])
    assert L.build_gold_ledger(s, c).count() == 5  # no bill: every statement row stays


def test_csv_rules_for_odd_lines(spark):
    # Made-up, deliberately malformed export lines for the test.
    odd = [
        "Data,Valor,Identificador,Descricao",
        '"05/03/2024","-40,5",t2,"a, ""b"" - Loja"',
        "2024-03-06,1e3,t3,x - 1 - Y",
        "1/2/2024, 12 ,t4",
        "",
        "06/03/2024,+7.25,t5,z,extra,fields",
    ]
    rows = parse_csv_lines(lines_df(spark, "a/b.csv", odd), STATEMENT_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [
        ("05/03/2024", None, "t2", 'a, "b" - Loja', "b.csv"),
        ("2024-03-06", None, "t3", "x - 1 - Y", "b.csv"),
        ("1/2/2024", None, "t4", None, "b.csv"),
        (None, None, None, None, "b.csv"),
        ("06/03/2024", 7.25, "t5", "z", "b.csv"),
    ]
    silver = L.normalise_statement(parse_csv_lines(lines_df(spark, "a/b.csv", odd), STATEMENT_SCHEMA))
    assert {r["Identificador"]: r["Entidade"] for r in silver.collect()} == {
        "t2": "Loja", "t3": "Y", "t4": None, None: None, "t5": ""}


def _model_layers(spark, data_dir):
    def lines(name):
        return [(r[0], r[1], r[2]) for r in spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
                .select("file_name", "line_no", "line").collect()]

    sb = M.bronze(lines("statement_files"), ["Data", "Valor", "Identificador", "Descricao"])
    cb = M.bronze(lines("card_files"), ["date", "title", "amount"])
    return M.silver_statement(sb), M.silver_card(cb)


def test_layers_match_model_on_odd_tables(spark, data_dir):
    ms, mc = _model_layers(spark, data_dir)
    odd = os.path.join(data_dir, "odd")
    s = L.normalise_statement(P.bronze_statement_rows(spark, odd))
    c = L.normalise_card(P.bronze_card_rows(spark, odd))
    assert {tuple(r) for r in s.select(*L.STATEMENT_SILVER_COLUMNS).collect()} == ms
    assert {tuple(r) for r in c.select(*L.CARD_SILVER_COLUMNS).collect()} == mc

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    for null_aware in (True, False):
        got = sorted((tuple(r) for r in L.build_gold_ledger(s, c, null_aware).collect()), key=key)
        assert got == sorted(M.gold(list(ms), list(mc), null_aware), key=key)


def test_reports_on_worked_rows(spark):
    s, c = frames(spark)
    cancelled = [tuple(r) for r in L.cancelled_bill_payments(s, c).collect()]
    assert cancelled == [("t3", date(2024, 3, 15), -130.0, "2024-03")]
    check = {r["month"]: tuple(r) for r in L.bill_amount_check(s, c).collect()}
    assert check["2024-03"] == ("2024-03", 1, -105.0, 1, -130.0, 25.0)
    assert check["2024-04"] == ("2024-04", 0, None, 1, -80.0, None)
    gold = L.build_gold_ledger(s, c)
    totals = {r["Entidade"]: (r["movements"], r["spent"]) for r in L.ledger_counterparty_totals(gold).collect()}
    assert totals["Padaria"] == (1, -25.0) and totals["Estorno"] == (1, 20.0)
    summary = {(r["month"], r["DebitoCredito"], r["Tipo"]): r["movements"]
               for r in L.ledger_monthly_summary(gold).collect()}
    assert summary[(None, "Debito", "RECEBIDO")] == 1 and summary[("2024-02", "Credito", "PAGO")] == 3


def test_bronze_files_equal_landed_lines(spark, scratch):
    lakehouse = Lakehouse(scratch)
    folder = os.path.join(scratch, "raw", "banco", "extrato", "conta-1")
    os.makedirs(folder)
    with open(os.path.join(folder, "statement.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(STATEMENT) + "\n")
    name = P.bronze_ingest(spark, lakehouse, "banco", "extrato", STATEMENT_SCHEMA)
    from_files = sorted(tuple(r) for r in spark.table(name).collect())
    from_lines = sorted(tuple(r) for r in parse_csv_lines(
        lines_df(spark, "conta-1/statement.csv", STATEMENT), STATEMENT_SCHEMA).collect())
    assert from_files == from_lines


def test_ledger_job_twice_gives_the_same_tables(spark, scratch):
    lakehouse = Lakehouse(scratch)
    statement = os.path.join(scratch, "raw", "banco", "extrato", "conta-1")
    card = os.path.join(scratch, "raw", "banco", "fatura", "conta-1")
    os.makedirs(statement)
    os.makedirs(card)
    with open(os.path.join(statement, "statement.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(STATEMENT) + "\n")
    with open(os.path.join(card, "Fatura_2024-03-15.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(CARD) + "\n")
    tables = ["bronze.banco_extrato", "bronze.banco_fatura", "silver.banco_extrato", "silver.banco_fatura",
              "gold.banco_movimentacao"]
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    first_gold = rows(P.refresh_ledger(spark, lakehouse))
    first = {t: rows(spark.table(t)) for t in tables}
    second_gold = rows(P.refresh_ledger(spark, lakehouse))
    second = {t: rows(spark.table(t)) for t in tables}
    assert first == second and first_gold == second_gold and len(first_gold) == 7
