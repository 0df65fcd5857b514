"""Ledger jobs: bank exports to bronze, silver and the reconciled gold ledger.

Two entry styles:

- ``bronze_ingest`` / ``refresh_ledger`` work on CSV files in a lakehouse's raw
  zone (``raw/<project>/extrato`` and ``raw/<project>/fatura``) and write every
  layer's table, each layer reading the table the previous one just wrote.
- The functions taking ``(spark, tables_dir)`` work on exports already landed
  as line tables (``statement_files`` / ``card_files``: one row per CSV line)
  in a folder of Parquet tables, and publish the layer they compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.catalog import Lakehouse, ensure_layer, read_fresh
from riverbank.functions.text import parse_day_first_date
from riverbank.operators import ledger as L
from riverbank.session import work_lakehouse
from riverbank.sinks.tables import sink_table_overwrite, sink_table_partitioned
from riverbank.sources.csv_files import CARD_SCHEMA, STATEMENT_SCHEMA, parse_csv_lines, scan_raw_files

PROJECT = "banco"
STATEMENT_TABLE = "extrato"
CARD_TABLE = "fatura"
LEDGER_TABLE = "movimentacao"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- file-based jobs


def bronze_ingest(
    spark: SparkSession,
    lakehouse: Lakehouse,
    project: str,
    table: str,
    schema: str,
    file_format: str = "csv",
    header: bool = True,
    partition_by: str | None = None,
) -> str:
    """Raw files of ``<project>/<table>`` -> ``bronze.<project>_<table>`` with ``arquivo_origem``; whole table replaced."""
    ensure_layer(spark, lakehouse.bronze, lakehouse.database_path(lakehouse.bronze))
    df = scan_raw_files(spark, lakehouse.raw(project, table), schema, file_format, header)
    name = f"{project}_{table}"
    if partition_by:
        return sink_table_partitioned(df, lakehouse, lakehouse.bronze, name, partition_by)
    return sink_table_overwrite(df, lakehouse, lakehouse.bronze, name)


def publish_silver(spark: SparkSession, lakehouse: Lakehouse, project: str = PROJECT) -> tuple[str, str]:
    """bronze statement and card tables -> silver tables; returns both names."""
    statement = L.normalise_statement(read_fresh(spark, f"{lakehouse.bronze}.{project}_{STATEMENT_TABLE}"))
    card = L.normalise_card(read_fresh(spark, f"{lakehouse.bronze}.{project}_{CARD_TABLE}"))
    s = sink_table_overwrite(statement, lakehouse, lakehouse.silver, f"{project}_{STATEMENT_TABLE}")
    c = sink_table_overwrite(card, lakehouse, lakehouse.silver, f"{project}_{CARD_TABLE}")
    return s, c


def publish_gold(spark: SparkSession, lakehouse: Lakehouse, project: str = PROJECT, null_aware: bool = True) -> str:
    """silver tables -> the gold ledger table; returns its name."""
    statement = read_fresh(spark, f"{lakehouse.silver}.{project}_{STATEMENT_TABLE}")
    card = read_fresh(spark, f"{lakehouse.silver}.{project}_{CARD_TABLE}")
    gold = L.build_gold_ledger(statement, card, null_aware)
    return sink_table_overwrite(gold, lakehouse, lakehouse.gold, f"{project}_{LEDGER_TABLE}")


def refresh_ledger(spark: SparkSession, lakehouse: Lakehouse, project: str = PROJECT) -> DataFrame:
    """The whole ledger job: both CSV sets to bronze, then silver, then gold; returns the gold table."""
    bronze_ingest(spark, lakehouse, project, STATEMENT_TABLE, STATEMENT_SCHEMA)
    bronze_ingest(spark, lakehouse, project, CARD_TABLE, CARD_SCHEMA)
    publish_silver(spark, lakehouse, project)
    return read_fresh(spark, publish_gold(spark, lakehouse, project))


# ---------------------------------------------------------------- landed-line jobs


def bronze_statement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze statement rows from landed statement lines."""
    return parse_csv_lines(read_landed(spark, tables_dir, "statement_files"), STATEMENT_SCHEMA)


def bronze_card_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze card rows from landed card-bill lines."""
    return parse_csv_lines(read_landed(spark, tables_dir, "card_files"), CARD_SCHEMA)


def publish_table(df: DataFrame, layer: str, table: str, purpose: str) -> DataFrame:
    """Replace a layer's table with ``df`` in a lakehouse of its own; returns the table."""
    spark = df.sparkSession
    lakehouse = work_lakehouse(spark, purpose)
    layer_db = getattr(lakehouse, layer)
    return read_fresh(spark, sink_table_overwrite(df, lakehouse, layer_db, table))


def _silver_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        L.normalise_statement(bronze_statement_rows(spark, tables_dir)),
        L.normalise_card(bronze_card_rows(spark, tables_dir)),
    )


def silver_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver statement movements, published as silver.banco_extrato."""
    statement = L.normalise_statement(bronze_statement_rows(spark, tables_dir))
    return publish_table(statement.select(*L.STATEMENT_SILVER_COLUMNS), "silver", f"{PROJECT}_{STATEMENT_TABLE}",
                      "silver-statement")


def silver_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver card movements, published as silver.banco_fatura."""
    card = L.normalise_card(bronze_card_rows(spark, tables_dir))
    return publish_table(card.select(*L.CARD_SILVER_COLUMNS), "silver", f"{PROJECT}_{CARD_TABLE}", "silver-card")


def gold_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled ledger with NOT IN semantics, published as gold.banco_movimentacao."""
    statement, card = _silver_frames(spark, tables_dir)
    return publish_table(L.build_gold_ledger(statement, card), "gold", f"{PROJECT}_{LEDGER_TABLE}", "gold-ledger")


def gold_ledger_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled ledger where only ids of cancelled payments are removed (NULL ids stay)."""
    statement, card = _silver_frames(spark, tables_dir)
    return L.build_gold_ledger(statement, card, null_aware=False)


def cancelled_bill_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement bill payments removed by reconciliation, with the matching bill month."""
    statement, card = _silver_frames(spark, tables_dir)
    return L.cancelled_bill_payments(statement, card)


def bill_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, card purchases on bills against statement bill payments."""
    statement, card = _silver_frames(spark, tables_dir)
    return L.bill_amount_check(statement, card)


def _gold_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    statement, card = _silver_frames(spark, tables_dir)
    return L.build_gold_ledger(statement, card)


def ledger_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, money out and running balance by payment date of the reconciled ledger."""
    return L.cash_flow(_gold_frame(spark, tables_dir))


def ledger_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger movements and totals per month, source and direction."""
    return L.ledger_monthly_summary(_gold_frame(spark, tables_dir))


def ledger_counterparty_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending per counterparty over the reconciled ledger."""
    return L.ledger_counterparty_totals(_gold_frame(spark, tables_dir))


def card_instalment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalments that the coming card bills already owe, per month."""
    return L.instalment_forecast(L.normalise_card(bronze_card_rows(spark, tables_dir)))


def statement_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines repeated across overlapping exports."""
    return L.statement_overlap_report(bronze_statement_rows(spark, tables_dir))


def bronze_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per source file with unusable dates and amounts counted."""
    return L.bronze_file_counts(bronze_statement_rows(spark, tables_dir), bronze_card_rows(spark, tables_dir))


def ledger_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement and card fields whose text does not convert, kept apart from bronze rows."""
    statement = parse_csv_lines(read_landed(spark, tables_dir, "statement_files"), STATEMENT_SCHEMA, keep_text=True)
    card = parse_csv_lines(read_landed(spark, tables_dir, "card_files"), CARD_SCHEMA, keep_text=True)
    bad_statement = L.parse_rejects(
        statement, "statement", {"Data": parse_day_first_date(F.col("Data")), "Valor": F.col("Valor")}
    )
    bad_card = L.parse_rejects(card, "card", {"date": F.col("date"), "amount": F.col("amount")})
    return bad_statement.unionByName(bad_card)


# ---------------------------------------------------------------- DuckDB restatements
# Each statement below restates one query over the landed line tables, written
# independently of the Spark code, for comparing results in tests.

_CSV_FIELDS = r"""list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:length(f)-1], '""', '"') ELSE f END)"""
_PLAIN_DOUBLE = r"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST({v} AS DOUBLE) END"
_ISO_DATE = r"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END"
_DAY_FIRST = r"CASE WHEN regexp_full_match({v}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({v}, '%d/%m/%Y') AS DATE) END"

_LAYERS_SQL = f"""
WITH s_split AS (
  SELECT file_name, line_no, line, {_CSV_FIELDS} AS f FROM statement_files WHERE line_no <> 1
), s_bronze AS (
  SELECT nullif(f[1], '') AS Data, nullif(f[2], '') AS Valor_text, nullif(f[3], '') AS Identificador,
         nullif(f[4], '') AS Descricao, regexp_extract(file_name, '[^/]*$') AS arquivo_origem, file_name, line_no, line
  FROM s_split
), s_typed AS (
  SELECT *, {_PLAIN_DOUBLE.format(v="Valor_text")} AS Valor FROM s_bronze
), c_split AS (
  SELECT file_name, line_no, line, {_CSV_FIELDS} AS f FROM card_files WHERE line_no <> 1
), c_bronze AS (
  SELECT nullif(f[1], '') AS date_text, nullif(f[2], '') AS title, nullif(f[3], '') AS amount_text,
         regexp_extract(file_name, '[^/]*$') AS arquivo_origem, file_name, line_no, line
  FROM c_split
), c_typed AS (
  SELECT *, {_ISO_DATE.format(v="date_text")} AS date, {_PLAIN_DOUBLE.format(v="amount_text")} AS amount FROM c_bronze
), s_silver AS (
  SELECT DISTINCT Identificador, {_DAY_FIRST.format(v="Data")} AS Data, {_DAY_FIRST.format(v="Data")} AS Data_Pgto,
         Descricao, 'Debito' AS DebitoCredito, CASE WHEN Valor < 0 THEN 'PAGO' ELSE 'RECEBIDO' END AS Tipo, Valor,
         regexp_extract(Descricao, ' - ([^-0-9]+)', 1) AS Entidade
  FROM s_typed
), c_silver AS (
  SELECT DISTINCT date AS Data, {_ISO_DATE.format(v="substring(arquivo_origem, 8, 10)")} AS Data_Pgto,
         title AS Descricao, 'Credito' AS DebitoCredito, 'PAGO' AS Tipo, -amount AS Valor,
         split_part(title, ' - ', 1) AS Entidade
  FROM c_typed
), bill_months AS (
  SELECT DISTINCT strftime(Data_Pgto, '%Y-%m') AS m FROM c_silver
  WHERE Descricao <> 'Pagamento recebido' AND Data_Pgto IS NOT NULL
), cancelled AS (
  SELECT Identificador, Data, Valor, strftime(Data, '%Y-%m') AS bill_month FROM s_silver
  WHERE Descricao = 'Pagamento de fatura' AND Data IS NOT NULL AND strftime(Data, '%Y-%m') IN (SELECT m FROM bill_months)
), card_kept AS (
  SELECT Data, Data_Pgto, DebitoCredito, Entidade, Tipo, Valor FROM c_silver WHERE Descricao <> 'Pagamento recebido'
), gold AS (
  SELECT Data, Data_Pgto, DebitoCredito, Entidade, Tipo, Valor FROM s_silver
  WHERE Identificador NOT IN (SELECT Identificador FROM cancelled)
  UNION ALL SELECT * FROM card_kept
)"""

SILVER_STATEMENT_SQL = _LAYERS_SQL + """
SELECT Identificador, Data, Data_Pgto, Descricao, DebitoCredito, Tipo, Valor, Entidade FROM s_silver"""

SILVER_CARD_SQL = _LAYERS_SQL + """
SELECT Data, Data_Pgto, Descricao, DebitoCredito, Tipo, Valor, Entidade FROM c_silver"""

BRONZE_STATEMENT_SQL = _LAYERS_SQL + """
SELECT Data, Valor, Identificador, Descricao, arquivo_origem FROM s_typed"""

BRONZE_CARD_SQL = _LAYERS_SQL + """
SELECT date, title, amount, arquivo_origem FROM c_typed"""

GOLD_LEDGER_SQL = _LAYERS_SQL + """
SELECT * FROM gold"""

GOLD_LEDGER_TWO_VALUED_SQL = _LAYERS_SQL + """
SELECT Data, Data_Pgto, DebitoCredito, Entidade, Tipo, Valor FROM s_silver
WHERE Identificador IS NULL
   OR Identificador NOT IN (SELECT Identificador FROM cancelled WHERE Identificador IS NOT NULL)
UNION ALL SELECT * FROM card_kept"""

CANCELLED_BILL_PAYMENTS_SQL = _LAYERS_SQL + """
SELECT Identificador, Data, Valor, bill_month FROM cancelled"""

BILL_AMOUNT_CHECK_SQL = _LAYERS_SQL + """
, card_side AS (
  SELECT strftime(Data_Pgto, '%Y-%m') AS month, count(DISTINCT Data_Pgto) AS bills, sum(Valor) AS card_total
  FROM c_silver WHERE Descricao <> 'Pagamento recebido' AND Data_Pgto IS NOT NULL GROUP BY 1
), bank_side AS (
  SELECT strftime(Data, '%Y-%m') AS month, count(*) AS payments, sum(Valor) AS paid_total
  FROM s_silver WHERE Descricao = 'Pagamento de fatura' AND Data IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.month, b.month) AS month, coalesce(c.bills, 0) AS bills, c.card_total,
       coalesce(b.payments, 0) AS payments, b.paid_total, c.card_total - b.paid_total AS gap
FROM card_side c FULL OUTER JOIN bank_side b ON c.month = b.month"""

LEDGER_MONTHLY_SUMMARY_SQL = _LAYERS_SQL + """
SELECT strftime(Data, '%Y-%m') AS month, DebitoCredito, Tipo, count(*) AS movements, sum(Valor) AS total_valor,
       count(*) FILTER (WHERE Valor IS NULL) AS null_valor
FROM gold GROUP BY ALL"""

LEDGER_COUNTERPARTY_TOTALS_SQL = _LAYERS_SQL + """
SELECT Entidade, count(*) AS movements, sum(Valor) AS spent FROM gold WHERE Tipo = 'PAGO' GROUP BY Entidade"""

STATEMENT_OVERLAP_REPORT_SQL = _LAYERS_SQL + """
SELECT Data, Valor, Identificador, Descricao, count(*) AS copies, count(DISTINCT arquivo_origem) AS files,
       list_sort(list(DISTINCT arquivo_origem)) AS file_list
FROM s_typed GROUP BY Data, Valor, Identificador, Descricao HAVING count(*) > 1"""

BRONZE_FILE_COUNTS_SQL = _LAYERS_SQL + f"""
SELECT 'extrato' AS source, arquivo_origem, count(*) AS rows,
       count(*) FILTER (WHERE ({_DAY_FIRST.format(v="Data")}) IS NULL) AS null_dates,
       count(*) FILTER (WHERE Valor IS NULL) AS null_amounts
FROM s_typed GROUP BY arquivo_origem
UNION ALL
SELECT 'fatura', arquivo_origem, count(*), count(*) FILTER (WHERE date IS NULL),
       count(*) FILTER (WHERE amount IS NULL)
FROM c_typed GROUP BY arquivo_origem"""

LEDGER_PARSE_REJECTS_SQL = _LAYERS_SQL + f"""
SELECT 'statement' AS source, file_name, line_no, line, 'Data' AS field, Data AS raw_value FROM s_typed
WHERE Data IS NOT NULL AND ({_DAY_FIRST.format(v="Data")}) IS NULL
UNION ALL
SELECT 'statement', file_name, line_no, line, 'Valor', Valor_text FROM s_typed WHERE Valor_text IS NOT NULL AND Valor IS NULL
UNION ALL
SELECT 'card', file_name, line_no, line, 'date', date_text FROM c_typed WHERE date_text IS NOT NULL AND date IS NULL
UNION ALL
SELECT 'card', file_name, line_no, line, 'amount', amount_text FROM c_typed WHERE amount_text IS NOT NULL AND amount IS NULL"""

LEDGER_CASH_FLOW_SQL = f"""
WITH days AS (
  SELECT Data_Pgto, coalesce(sum(Valor) FILTER (WHERE Valor > 0), 0) AS received, coalesce(sum(Valor) FILTER (WHERE Valor < 0), 0) AS paid
  FROM ({GOLD_LEDGER_SQL}) g GROUP BY 1
)
SELECT d.Data_Pgto, d.received, d.paid, (SELECT sum(e.received + e.paid) FROM days e WHERE e.Data_Pgto <= d.Data_Pgto) FROM days d"""

CARD_INSTALMENT_FORECAST_SQL = _LAYERS_SQL + r"""
, latest AS (
  SELECT date_trunc('month', max(Data_Pgto)) AS m FROM c_silver
), due AS (
  SELECT m, Valor, CAST(regexp_extract(d, '([0-9]+)/[0-9]+$', 1) AS INT) AS k, CAST(regexp_extract(d, '[0-9]+/([0-9]+)$', 1) AS INT) AS n
  FROM (SELECT *, rtrim(Descricao, ' ') AS d FROM c_silver), latest
  WHERE date_trunc('month', Data_Pgto) = m AND regexp_full_match(d, '(?s).* - Parcela [0-9]{1,2}/[0-9]{1,2}')
)
SELECT strftime(m + to_months(CAST(ahead AS INT)), '%Y-%m') AS month, count(*) AS instalments, sum(Valor) AS total_valor
FROM due, range(1, 100) later(ahead) WHERE k >= 1 AND ahead <= n - k GROUP BY 1"""
