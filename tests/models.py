"""Plain-Python models of the library's rules, written from the rules themselves, for brute-force comparison.

They process rows one at a time with dicts and loops: slow, obviously
sequential, and independent of how the Spark jobs are built.
"""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime

MARKERS = {"None", "nan", "NaT"}


# ---------------------------------------------------------------- text rules


def text(v, markers=MARKERS):
    return None if v is None or v in markers else v


def as_long(v, markers=MARKERS):
    v = text(v, markers)
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", v):
        return None
    n = int(v.split(".")[0])
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def as_timestamp(v, markers=MARKERS):
    v = text(v, markers)
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", v):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in v else "%Y-%m-%d %H:%M:%S"
    try:
        return datetime.strptime(v, fmt)
    except ValueError:
        return None


def as_double(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return None
    return float(v)


def as_iso_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return date.fromisoformat(v)
    except ValueError:
        return None


def as_day_first_date(v):
    if v is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", v):
        return None
    d, m, y = v.split("/")
    try:
        return date(int(y), int(m), int(d))
    except ValueError:
        return None


# ---------------------------------------------------------------- changes and merge

OP_RANK = {"DELETE": 3, "UPDATE": 2, "INSERT": 1}


def _desc_key(v):
    """Sort key for 'greater first, NULL lowest' when sorting ascending by the negation."""
    return (v is not None, v)


def winner(rows, key, order, values, position=None):
    """The winning change among rows of one key (rows are dicts)."""
    def rank(r):
        k = []
        if position:
            k.append(_desc_key(r[position]))
        k += [_desc_key(r[order]), OP_RANK.get(r["operacao"], 0)]
        k += [_desc_key(r[c]) for c in values]
        k.append(_desc_key(r["operacao"]))
        return k
    return max(rows, key=rank)


def latest_per_key(rows, key, order, values, position=None):
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r)
    return {k: winner(g, key, order, values, position) for k, g in groups.items()}


def merge_batch(replica, rows, key, order, values, columns, position=None, insert_updates=False):
    """Apply one batch to a replica (list of dicts), one winner per key, exactly by the merge table."""
    winners = latest_per_key(rows, key, order, values, position)
    out = list(replica)
    for k, w in winners.items():
        op = w["operacao"]
        new = {c: w[c] for c in columns}
        if k is None:
            if op in ("INSERT", "UPDATE"):
                out.append(new)
            continue
        present = [i for i, r in enumerate(out) if r[key] == k]
        if present:
            if op == "DELETE":
                out = [r for r in out if r[key] != k]
            elif op == "UPDATE" or (op == "INSERT" and insert_updates):
                for i in present:
                    out[i] = dict(new)
        elif op in ("INSERT", "UPDATE"):
            out.append(new)
    return out


def canon(rows, columns):
    """Rows as a sorted list of tuples, for order-free comparison."""
    return sorted((tuple(r[c] for c in columns) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


# ---------------------------------------------------------------- change-log decoding

HEADER = re.compile(r"table (\S+): ([A-Za-z_]+):(?: (.*))?", re.S)
ENTRY = re.compile(r"""("(?:[^"]|"")+"|\w+)\[(.+?)\]:('(?:[^']++|'')*+'|\S+)""")


def decode_line(data):
    m = HEADER.fullmatch(data)
    if not m:
        return None
    table, op, rest = m.group(1), m.group(2), m.group(3) or ""
    fields = {}
    for name, _type, value in ENTRY.findall(rest):
        if name.startswith('"'):
            name = name[1:-1].replace('""', '"')
        if value == "null":
            value = None
        elif len(value) >= 2 and value.startswith("'") and value.endswith("'"):
            value = value[1:-1].replace("''", "'")
        fields.pop(name, None)
        fields[name] = value
    return table, op, fields


def lsn_value(lsn):
    hi, lo = lsn.split("/")
    return int(hi, 16) * 2 ** 32 + int(lo, 16)


# ---------------------------------------------------------------- ledger


def split_csv(line):
    """Fields of one CSV line: commas outside quotes split, "" inside quotes is one quote."""
    return next(csv.reader(io.StringIO(line), doublequote=True)) if line else []


def bronze(lines, names):
    """Rows (dict) of a line table, header skipped, fields by position, missing or empty fields None."""
    out = []
    for file_name, line_no, line in lines:
        if line_no == 1:
            continue
        f = split_csv(line)
        row = {n: (f[i] if i < len(f) and f[i] != "" else None) for i, n in enumerate(names)}
        row["arquivo_origem"] = file_name.rsplit("/", 1)[-1]
        out.append(row)
    return out


def counterparty(desc):
    if desc is None:
        return None
    m = re.search(r" - ([^-0-9]+)", desc)
    return m.group(1) if m else ""


def silver_statement(rows):
    out = set()
    for r in rows:
        d = as_day_first_date(r["Data"])
        v = as_double(r["Valor"])
        tipo = "PAGO" if v is not None and v < 0 else "RECEBIDO"
        out.add((r["Identificador"], d, d, r["Descricao"], "Debito", tipo, v, counterparty(r["Descricao"])))
    return out


def silver_card(rows):
    out = set()
    for r in rows:
        pgto = as_iso_date(r["arquivo_origem"][7:17])
        v = as_double(r["amount"])
        title = r["title"]
        ent = None if title is None else title.split(" - ", 1)[0]
        out.add((as_iso_date(r["date"]), pgto, title, "Credito", "PAGO", None if v is None else -v, ent))
    return out


def gold(statement, card, null_aware=True):
    months = {c[1].strftime("%Y-%m") for c in card if c[2] is not None and c[2] != "Pagamento recebido" and c[1]}
    excluded = [s[0] for s in statement
                if s[3] == "Pagamento de fatura" and s[1] is not None and s[1].strftime("%Y-%m") in months]
    if null_aware:
        if not excluded:
            kept = list(statement)
        elif any(e is None for e in excluded):
            kept = []
        else:
            kept = [s for s in statement if s[0] is not None and s[0] not in set(excluded)]
    else:
        ex = {e for e in excluded if e is not None}
        kept = [s for s in statement if s[0] is None or s[0] not in ex]
    rows = [(s[1], s[2], s[4], s[7], s[5], s[6]) for s in kept]
    rows += [(c[0], c[1], c[3], c[6], c[4], c[5]) for c in card if c[2] is not None and c[2] != "Pagamento recebido"]
    return rows
