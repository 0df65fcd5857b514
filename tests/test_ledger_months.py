"""The month-wise ledger against a full rebuild, over waves of files with late bills, shared ids and ids that are missing."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest

from riverbank.catalog import Lakehouse
from riverbank.operators import ledger as L
from riverbank.streaming.ledger_stream import MonthlyLedger, stream_ledger_files, update_ledger


def land(lake, table, name, header, lines):
    folder = lake.raw("banco", table)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join([header, *lines]) + "\n")


def land_statement(lake, name, lines):
    land(lake, "extrato", name, "Data,Valor,Identificador,Descricao", lines)


def land_bill(lake, date, lines):
    land(lake, "fatura", f"Fatura_{date}.csv", "date,title,amount", lines)


def copies(rows):
    return Counter(tuple(r) for r in rows.collect())


def gold_files(lake):
    return {month: set(glob.glob(f"{month}/part-*")) for month in glob.glob(f"{lake.table_path('gold', 'banco_movimentacao')}/months/mes=*")}


@pytest.mark.parametrize("seed", [1, 2])
def test_waves_of_files_equal_a_full_rebuild(spark, scratch, seed):
    draw = random.Random(seed)
    lake, before = Lakehouse(scratch), Counter()
    for wave in range(3):
        # made-up bank exports; in the last wave a payment has no id, which removes every statement row
        lines = []
        for _ in range(12):
            what = draw.choice(["Pix - A - 1", "Pagamento de fatura", "Compra - B"])
            ident = draw.choice(["a", "b", "c", "d", "e", "" if what[0] != "P" or wave == 2 else "f"])
            lines.append(f"{draw.randint(10, 12)}/0{draw.randint(1, 6)}/2024,{draw.randint(-3, 3)}.00,{ident},{what}")
        land_statement(lake, f"s{wave}.csv", lines + ["31/02/2024,1.00,x,Pix"])
        if wave:
            land_bill(lake, f"2024-0{draw.randint(1, 6)}-15", ["2024-01-03,Loja,5.00", "2024-02-30,Padaria,1.00", "2024-01-03,Pagamento recebido,-5.00"])
        else:
            os.makedirs(lake.raw("banco", "fatura"))
        changes = update_ledger(spark, lake).collect()
        after = copies(stream_ledger_files(spark, lake))
        assert {tuple(r)[:6]: (r.old_copies, r.new_copies) for r in changes} == {
            row: (before[row], after[row]) for row in before | after if before[row] != after[row]}
        rebuilt = L.build_gold_ledger(L.normalise_statement(spark.table("bronze.banco_extrato")), L.normalise_card(spark.table("bronze.banco_fatura")))
        assert after == copies(rebuilt)
        before = after
    assert update_ledger(spark, lake).count() == 0


def test_only_changed_months_are_rewritten_and_emptied_months_stay_empty(spark, scratch):
    lake = Lakehouse(scratch)
    # made-up bank exports
    land_statement(lake, "a.csv", ["05/01/2024,-1.00,p,Pagamento de fatura", "06/02/2024,2.00,p,Estorno", "07/03/2024,3.00,q,Pix"])
    os.makedirs(lake.raw("banco", "fatura"))
    update_ledger(spark, lake)
    first = gold_files(lake)
    land_bill(lake, "2024-01-20", ["2023-12-24,Loja,9.00"])  # cancels id p, which February shares
    land_statement(lake, "b.csv", ["07/03/2024,3.00,q,Pix"])  # known already
    assert sorted((r.Valor, r.old_copies, r.new_copies) for r in update_ledger(spark, lake).collect()) == [(-9, 0, 1), (-1, 1, 0), (2, 1, 0)]
    second = gold_files(lake)
    assert {os.path.basename(m) for m in second if second[m] != first.get(m)} == {"mes=2023-12", "mes=2024-01", "mes=2024-02"}
    assert sorted(r.Valor for r in stream_ledger_files(spark, lake).collect()) == [-9, 3]


def test_an_interrupted_update_still_reports_every_difference(spark, scratch, monkeypatch):
    lake = Lakehouse(scratch)
    land_statement(lake, "a.csv", ["05/01/2024,1.00,p,Pix"])  # made-up bank export
    os.makedirs(lake.raw("banco", "fatura"))
    replace = MonthlyLedger._replace_gold_months

    def then_stop(*args):
        replace(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(MonthlyLedger, "_replace_gold_months", then_stop)
        with pytest.raises(Exception, match="stopped"):
            update_ledger(spark, lake)
    land_statement(lake, "b.csv", ["05/01/2024,2.00,r,Pix"])
    assert sorted((r.Valor, r.old_copies, r.new_copies) for r in update_ledger(spark, lake).collect()) == [(1, 0, 1), (2, 0, 1)]
