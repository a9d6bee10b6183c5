"""Loading text sources into declared schemas, and keyed corrections."""

import datetime as dt
import os
import tempfile

import pytest

from slicewise.operators.cleaning import apply_corrections
from slicewise.operators.quality import column_profile
from slicewise.sources.raw import load_csv, write_csv
from slicewise.sources.schemas import RAW_SCHEMAS


def write(text):
    folder = tempfile.mkdtemp(prefix="slicewise-csv-")
    path = os.path.join(folder, "runner_orders.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_keeps_placeholder_text(spark):
    # Made-up delivery log rows in the source file's own format.
    path = write(
        "order_id,runner_id,pickup_time,distance,duration,cancellation\n"
        "1,1,01-01-2021 18:10:00,20km,32 minutes,\n"
        "6,3,null,null,null,Kitchen cancelled\n"
        "7,2,08-01-2020 21:30:45,25km,25mins,NaN\n"
    )
    rows = {r.order_id: r for r in load_csv(spark, path, "runner_orders").collect()}
    assert rows[6].pickup_time == "null"
    assert rows[7].cancellation == "NaN"
    assert rows[1].cancellation is None


def test_csv_value_that_does_not_fit_fails(spark):
    path = write("order_id,runner_id,pickup_time,distance,duration,cancellation\nx,1,,,,\n")
    with pytest.raises(Exception):
        load_csv(spark, path, "runner_orders").collect()


def test_apply_corrections_overwrites_only_given_cells(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], "id long, name string, v double")
    fixes = spark.createDataFrame([(2, None, 20.0), (3, "z", None), (9, "q", 9.0)], "id long, name string, v double")
    got = sorted(tuple(r) for r in apply_corrections(df, fixes, "id").collect())
    assert got == [(1, "a", 1.0), (2, "b", 20.0), (3, "z", 3.0)]


def test_csv_files_give_back_every_text_and_time(spark):
    # Made-up lines with what CSV files tend to lose.
    texts = [None, "", " ", " 4, 6 ", "null", "NaN", 'say "no" please', '"', '""', "a\nb", "a\r\nb\r", "\n", "\\", '\\"', "#4", "é ß 東", "\t", "x,", "'"]
    moment = dt.datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [(k if k % 3 else None, k, 1, a, texts[-k], moment + dt.timedelta(microseconds=k)) for k, a in enumerate(texts)] * 2
    lines = spark.createDataFrame(rows, RAW_SCHEMAS["customer_orders"])
    folder = tempfile.mkdtemp(prefix="slicewise-csv-")
    for _ in range(2):
        write_csv(lines.repartition(3), f"{folder}/lines")
        found = load_csv(spark, f"{folder}/lines", "customer_orders", line_end="\n")
        assert sorted(map(repr, found.collect())) == sorted(map(repr, lines.collect()))
        profile = {r.column_name: tuple(r)[1:] for r in column_profile(found).collect()}
        assert profile["exclusions"] == (len(rows), 2, len(texts) - 1) and profile["order_time"] == (len(rows), 0, len(texts))
        assert {tuple(r)[1:] for r in column_profile(found.limit(0)).collect()} == {(0, 0, 0)}
