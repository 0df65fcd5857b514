"""Ledger layers: bronze exports -> silver movements -> one reconciled gold ledger.

Reconciliation rule: a bank-statement line that pays a card bill
(``Pagamento de fatura``) is replaced by the purchases on that bill, so every
expense is counted once. Payments and bills are matched by calendar month
alone; amounts are never compared (``bill_amount_check`` reports the gaps).

Scale notes:

- The set of bill months is bounded by the calendar (a few hundred values per
  century), so it is broadcast; nothing else is.
- Excluding cancelled payments is a null-aware ``NOT IN``. Spark can only run
  that as a broadcast join, which does not survive a large exclusion set, so
  it is rewritten as a shuffled ``left_anti`` join plus two scalar subqueries
  (is the set empty, does it hold a NULL) that restore the three-valued result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.functions.ledger import (
    BILL_PAYMENT,
    BILL_PAYMENT_RECEIVED,
    INSTALMENT,
    PAID,
    SOURCE_ACCOUNT,
    SOURCE_CARD,
    bill_date_from_file_name,
    classify_direction,
    extract_counterparty,
    extract_merchant,
    negate_amount,
)
from riverbank.functions.text import month_key, parse_day_first_date

GOLD_COLUMNS = ["Data", "Data_Pgto", "DebitoCredito", "Entidade", "Tipo", "Valor"]
STATEMENT_SILVER_COLUMNS = ["Identificador", "Data", "Data_Pgto", "Descricao", "DebitoCredito", "Tipo", "Valor", "Entidade"]
CARD_SILVER_COLUMNS = ["Data", "Data_Pgto", "Descricao", "DebitoCredito", "Tipo", "Valor", "Entidade"]


def normalise_statement(bronze: DataFrame) -> DataFrame:
    """Silver statement: dated, signed, deduplicated movements with a counterparty.

    The file name plays no part, so lines repeated by overlapping exports collapse.
    """
    return (
        bronze.select(
            F.col("Identificador"),
            parse_day_first_date("Data").alias("Data"),
            F.col("Descricao"),
            F.lit(SOURCE_ACCOUNT).alias("DebitoCredito"),
            classify_direction("Valor").alias("Tipo"),
            F.col("Valor"),
        )
        .distinct()
        .select(
            "Identificador", "Data", F.col("Data").alias("Data_Pgto"), "Descricao", "DebitoCredito", "Tipo",
            "Valor", extract_counterparty("Descricao").alias("Entidade"),
        )
    )


def normalise_card(bronze: DataFrame) -> DataFrame:
    """Silver card: purchases as outflows carrying the bill date from the file name, deduplicated.

    Every card row is PAGO, refunds included; identical purchases on one day and bill collapse.
    """
    return (
        bronze.select(
            F.col("date").alias("Data"),
            bill_date_from_file_name("arquivo_origem").alias("Data_Pgto"),
            F.col("title").alias("Descricao"),
            F.lit(SOURCE_CARD).alias("DebitoCredito"),
            F.lit(PAID).alias("Tipo"),
            negate_amount("amount").alias("Valor"),
        )
        .distinct()
        .withColumn("Entidade", extract_merchant("Descricao"))
    )


def card_purchases(card: DataFrame) -> DataFrame:
    """Card rows that are purchases or refunds: the bill's own payment line and NULL titles are out."""
    return card.where(F.col("Descricao") != F.lit(BILL_PAYMENT_RECEIVED))


def bill_months(card: DataFrame) -> DataFrame:
    """Distinct months (yyyy-MM) of bill dates that carry at least one purchase line."""
    return (
        card_purchases(card)
        .where(F.col("Data_Pgto").isNotNull())
        .select(month_key("Data_Pgto").alias("bill_month"))
        .distinct()
    )


def bill_payments(statement: DataFrame) -> DataFrame:
    """Statement rows that pay a card bill; the description must match exactly."""
    return statement.where(F.col("Descricao") == F.lit(BILL_PAYMENT))


def cancelled_bill_payments(statement: DataFrame, card: DataFrame) -> DataFrame:
    """Bill payments whose month has a card bill: these are replaced by the bill's purchases."""
    months = bill_months(card)
    payments = bill_payments(statement).withColumn("bill_month", month_key("Data"))
    # Calendar months are a small bounded set: broadcast them.
    return payments.join(F.broadcast(months), "bill_month", "left_semi").select(
        "Identificador", "Data", "Valor", "bill_month"
    )


def kept_statement_rows(statement: DataFrame, card: DataFrame, null_aware: bool = True) -> DataFrame:
    """Statement rows that stay in the ledger: those whose id is no cancelled payment's (see ``without_ids``)."""
    return without_ids(statement, cancelled_bill_payments(statement, card).select("Identificador").distinct(), null_aware)


def without_ids(statement: DataFrame, excluded: DataFrame, null_aware: bool = True) -> DataFrame:
    """Statement rows whose ``Identificador`` is not among the distinct ids of ``excluded``.

    ``null_aware`` (the default) keeps the ``NOT IN`` semantics of the reconciliation:
    with no cancelled payment every row stays; otherwise rows with a NULL id go,
    and if a cancelled payment has a NULL id no statement row stays at all.
    With ``null_aware=False`` a row goes only when its id is a cancelled payment's id.
    """
    kept = statement.join(excluded.where(F.col("Identificador").isNotNull()), "Identificador", "left_anti")
    if not null_aware:
        return kept
    # One scalar subquery over the same distinct ids: is the set empty, does it hold a NULL.
    flags = excluded.select(F.struct(
        F.count(F.lit(1)).alias("ids"),
        F.coalesce(F.max(F.col("Identificador").isNull().cast("int")), F.lit(0)).alias("has_null"),
    )).scalar()
    keep = (flags["ids"] == 0) | (flags["has_null"] == 0) & F.col("Identificador").isNotNull()
    return kept.where(keep)


def build_gold_ledger(statement: DataFrame, card: DataFrame, null_aware: bool = True) -> DataFrame:
    """Gold ledger: kept statement rows, then card purchases; duplicates stay."""
    bank = kept_statement_rows(statement, card, null_aware).select(*GOLD_COLUMNS)
    purchases = card_purchases(card).select(*GOLD_COLUMNS)
    return bank.unionByName(purchases)


def ledger_monthly_summary(gold: DataFrame) -> DataFrame:
    """Movements and total amount per (month, DebitoCredito, Tipo); NULL dates form one month."""
    return gold.groupBy(month_key("Data").alias("month"), "DebitoCredito", "Tipo").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("Valor").alias("total_valor"),
        F.count_if(F.col("Valor").isNull()).alias("null_valor"),
    )


def cash_flow(gold: DataFrame) -> DataFrame:
    """Per payment date: money received, money paid and the balance since the first date; movements without a date enter no balance."""
    amount = F.coalesce("Valor", F.lit(0.0))
    days = gold.groupBy("Data_Pgto").agg(
        F.sum(F.greatest(amount, F.lit(0.0))).alias("received"), F.sum(F.least(amount, F.lit(0.0))).alias("paid"))
    dated = F.col("Data_Pgto").isNotNull()
    so_far = F.sum(F.when(dated, F.col("received") + F.col("paid"))).over(Window.orderBy("Data_Pgto"))  # a row per calendar day
    return days.withColumn("balance", F.when(dated, so_far))


def ledger_counterparty_totals(gold: DataFrame) -> DataFrame:
    """Spending per exact counterparty text over paid movements."""
    return (
        gold.where(F.col("Tipo") == F.lit(PAID))
        .groupBy("Entidade")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("Valor").alias("spent"))
    )


def bill_amount_check(statement: DataFrame, card: DataFrame) -> DataFrame:
    """Per bill month: bills and purchase total on the card side, payments and paid total on the statement side."""
    card_side = (
        card_purchases(card)
        .where(F.col("Data_Pgto").isNotNull())
        .groupBy(month_key("Data_Pgto").alias("month"))
        .agg(F.count_distinct("Data_Pgto").alias("bills"), F.sum("Valor").alias("card_total"))
    )
    bank_side = (
        bill_payments(statement)
        .where(F.col("Data").isNotNull())
        .groupBy(month_key("Data").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("Valor").alias("paid_total"))
    )
    both = card_side.join(bank_side, "month", "full_outer")
    return both.select(
        "month",
        F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"),
        "card_total",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "paid_total",
        (F.col("card_total") - F.col("paid_total")).alias("gap"),
    )


def instalment_forecast(card: DataFrame) -> DataFrame:
    """What the months after the latest bill already owe for purchases paid in instalments.

    Instalment k of n on the latest bills falls due again in each of the next n - k months. Earlier bills play no part, as
    what is still open on them recurs on the latest.
    """
    latest = card.select(F.trunc(F.max("Data_Pgto"), "MM")).scalar()
    part = [F.regexp_extract("Descricao", INSTALMENT, group).try_cast("int") for group in (1, 2)]
    still_due = card.where(F.trunc("Data_Pgto", "MM") == latest).select((part[1] - part[0]).alias("months"), part[0].alias("k"), "Valor")
    # At most 98 rows are left to repeat for each month.
    owed = still_due.where((F.col("k") >= 1) & (F.col("months") >= 1)).groupBy("months").agg(F.count(F.lit(1)).alias("n"), F.sum("Valor").alias("total"))
    ahead = owed.select("n", "total", F.explode(F.sequence(F.lit(1), F.col("months"))).alias("ahead"))
    return ahead.groupBy(month_key(F.add_months(latest, F.col("ahead"))).alias("month")).agg(
        F.sum("n").alias("instalments"), F.sum("total").alias("total_valor"))


def statement_overlap_report(bronze_statement: DataFrame) -> DataFrame:
    """Statement rows present more than once, with how many copies and in which files."""
    return (
        bronze_statement.groupBy("Data", "Valor", "Identificador", "Descricao")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("arquivo_origem").alias("files"),
            # Bounded by the number of export files that repeat one line.
            F.array_sort(F.collect_set("arquivo_origem")).alias("file_list"),
        )
        .where(F.col("copies") > 1)
    )


def bronze_file_counts(bronze_statement: DataFrame, bronze_card: DataFrame) -> DataFrame:
    """Rows per loaded file, with how many have no usable date or amount."""
    statement = bronze_statement.select(
        F.lit("extrato").alias("source"),
        "arquivo_origem",
        parse_day_first_date("Data").isNull().alias("no_date"),
        F.col("Valor").isNull().alias("no_amount"),
    )
    card = bronze_card.select(
        F.lit("fatura").alias("source"),
        "arquivo_origem",
        F.col("date").isNull().alias("no_date"),
        F.col("amount").isNull().alias("no_amount"),
    )
    return (
        statement.unionByName(card)
        .groupBy("source", "arquivo_origem")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("no_date").alias("null_dates"),
            F.count_if("no_amount").alias("null_amounts"),
        )
    )


def parse_rejects(parsed_lines: DataFrame, source: str, checks: dict[str, "F.Column"]) -> DataFrame:
    """One row per field that has text but no typed value.

    ``parsed_lines`` comes from ``parse_csv_lines(..., keep_text=True)``;
    ``checks`` maps a declared field name to its typed value.
    """
    per_field = [
        F.struct(F.lit(name).alias("field"), F.col(f"{name}__text").alias("raw_value"), typed.isNull().alias("bad"))
        for name, typed in checks.items()
    ]
    return (
        parsed_lines.select("file_name", "line_no", "line", F.explode(F.array(*per_field)).alias("f"))
        .where(F.col("f.raw_value").isNotNull() & F.col("f.bad"))
        .select(
            F.lit(source).alias("source"),
            "file_name",
            "line_no",
            "line",
            F.col("f.field").alias("field"),
            F.col("f.raw_value").alias("raw_value"),
        )
    )
