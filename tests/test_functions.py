"""Column functions: strict text rules and their edge cases."""

from __future__ import annotations

from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbank.functions import text as X


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_long_rules(spark):
    cases = {"250": 250, "250.0": 250, "-7": -7, "+3": 3, "250.5": None, "1e3": None, " 5": None, "None": None,
             "nan": None, "": None, "99999999999999999999": None}
    assert {k: one(spark, lambda c: X.parse_long(X.null_if_marker(c)), k) for k in cases} == cases


def test_timestamp_rules_read_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = spark.createDataFrame([("2024-03-01 10:00:00.5",)], "v string").select(
            F.date_format(F.to_utc_timestamp(X.parse_utc_timestamp(F.col("v")), "America/Sao_Paulo"),
                          "yyyy-MM-dd HH:mm:ss.SSS").alias("r")).first()["r"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-03-01 10:00:00.500"
    cases = {"2024-03-01 10:00:00": datetime(2024, 3, 1, 10), "2024-03-01 10:00:00.123456": datetime(2024, 3, 1, 10, 0, 0, 123456),
             "2024-03-01 10:00:00.1234567": None, "2024-02-30 10:00:00": None, "2024-03-01T10:00:00": None,
             "NaT": None}
    assert {k: one(spark, lambda c: X.parse_utc_timestamp(X.null_if_marker(c)), k) for k in cases} == cases


def test_dates_and_doubles(spark):
    assert one(spark, X.parse_iso_date, "2024-02-29") == date(2024, 2, 29)
    assert one(spark, X.parse_iso_date, "2023-02-29") is None
    assert one(spark, X.parse_iso_date, "2023-4-5") is None
    assert one(spark, X.parse_day_first_date, "31/12/2023") == date(2023, 12, 31)
    assert one(spark, X.parse_day_first_date, "1/2/2024") is None
    assert one(spark, X.parse_plain_double, "-40.5") == -40.5
    assert [one(spark, X.parse_plain_double, v) for v in ["1,5", "1.234,50", "NaN", "12d", "1e3"]] == [None] * 5


def test_log_positions_sort_as_numbers(spark):
    values = [one(spark, X.lsn_value, v) for v in ["0/FF", "0/100", "1/0", "1D9CCA23/88360000"]]
    assert values == [255, 256, 2 ** 32, 0x1D9CCA23 * 2 ** 32 + 0x88360000]
    assert one(spark, X.lsn_value, "not-an-lsn") is None


def test_file_name_times_and_formatting(spark):
    assert one(spark, X.poll_file_time, "24-01-25-00-20-06-750709.parquet") == datetime(2024, 1, 25, 0, 20, 6, 750709)
    assert one(spark, X.poll_file_time, "merged.parquet") is None
    stamps = spark.createDataFrame([(datetime(2024, 3, 1, 10, 0, 0, 500000),), (datetime(2024, 3, 1, 10, 0, 0),),
                                    (None,)], "v timestamp")
    assert [r[0] for r in stamps.select(X.format_utc_timestamp("v")).collect()] == [
        "2024-03-01 10:00:00.5", "2024-03-01 10:00:00", None]
    assert one(spark, X.decoded_file_name, "Fatura%202024+x.csv") == "Fatura 2024+x.csv"
    assert one(spark, X.base_name, "conta-1/Fatura_2024-03-15.csv") == "Fatura_2024-03-15.csv"


TEXT = st.text(st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\x00"), max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=6))
def test_csv_fields_round_trip(spark, rows):
    import csv
    import io

    from riverbank.sources.csv_files import parse_csv_lines

    lines = ["Data,Valor,Identificador,Descricao"]
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(r)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([("f/x.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    got = [(r["Data"], r["Identificador"], r["Descricao"])
           for r in parse_csv_lines(df, "Data STRING, Valor STRING, Identificador STRING, Descricao STRING")
           .orderBy("Data", "Identificador", "Descricao").collect()]
    want = [tuple(v if v != "" else None for v in (r[0], r[2], r[3])) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


TOTALS = st.one_of(st.integers(0, 10 ** 6), st.integers(0, 10 ** 6).map(str), st.floats(0, 1e6, allow_nan=False),
                   st.sampled_from(["12.5", "", "x", None, True]), st.text(max_size=4))
