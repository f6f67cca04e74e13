"""Row rules on small hand-built inputs, including NULLs, padding and odd codes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import int_to_date, repaired_price, repaired_sales
from quarry.operators import cleanse
from quarry.operators.history import derive_end_dates, keep_latest
from quarry.operators.joins import enrich_left, find_orphans

AS_OF = "2025-01-01 00:00:00"

# sales, qty, price -> repaired sales, repaired price
MEASURES = [
    ((60, 3, 20), (60, 20)),
    ((None, 3, 20), (60, 20)),
    ((0, 3, 20), (60, 20)),
    ((-60, 3, 20), (60, 20)),
    ((50, 3, 20), (60, 20)),
    ((60, 3, -20), (60, 20)),
    ((71, 3, None), (71, 23)),
    ((60, 3, 0), (0, 20)),
    ((-71, 3, None), (None, -23)),
    ((None, 3, None), (None, None)),
    ((60, 0, None), (60, None)),
    ((60, 0, 20), (0, 20)),
    ((60, None, 20), (60, 20)),
]


def test_measure_repairs_truth_table(spark):
    df = spark.createDataFrame([m[0] for m in MEASURES], "s int, q int, p int")
    got = df.select(repaired_sales("s", "q", "p").alias("s"), repaired_price("s", "q", "p").alias("p")).collect()
    assert [(r.s, r.p) for r in got] == [m[1] for m in MEASURES]


def test_measure_repairs_as_written_swap(spark):
    df = spark.createDataFrame([(71, 3, None), (50, 3, 20)], "sls_sales int, sls_quantity int, sls_price int")
    got = cleanse.repair_measures(df, "sls_sales", "sls_quantity", "sls_price", swap_outputs=True).collect()
    assert [(r.sls_sales, r.sls_price) for r in got] == [(23, 71), (20, 60)]


@pytest.mark.parametrize("value,expected", [
    (20240229, dt.date(2024, 2, 29)), (0, None), (2024011, None), (None, None),
    (20230231, None), (-1234567, None), (19990101, dt.date(1999, 1, 1))])
def test_integer_dates(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v int")
    assert df.select(int_to_date("v").alias("d")).first().d == expected


def test_integer_dates_strict_raises(spark):
    df = spark.createDataFrame([(20230231,)], "v int")
    with pytest.raises(Exception):
        df.select(int_to_date("v", strict=True)).collect()


def _one_column(spark, values, fn, *args):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r.c for r in fn(df, "c", *args).collect()]


def test_code_decoders(spark):
    assert _one_column(spark, [" s", "M", "X", None], cleanse.decode_marital_status) == \
        ["Single", "Married", "n/a", "n/a"]
    assert _one_column(spark, ["f ", "M", "Female", None], cleanse.decode_gender) == \
        ["Female", "Male", "n/a", "n/a"]
    assert _one_column(spark, ["R ", "m", "S ", "T", None], cleanse.decode_product_line) == \
        ["Road", "Mountain", "Other Sales", "Touring", "n/a"]
    assert _one_column(spark, [" female ", "F", "MALE", "m", "", None], cleanse.normalize_gender) == \
        ["Female", "Female", "Male", "Male", "n/a", "n/a"]


def test_country_normalization_keeps_other_values_untrimmed(spark):
    assert _one_column(spark, ["US", " usa ", "United States", "DE", "", "  ", None, " Peru", "canada"],
                       cleanse.normalize_country) == \
        ["United States", "United States", "United States", "Germany", "n/a", "n/a", "n/a", " Peru", "canada"]


def test_trim_leaves_tabs(spark):
    assert _one_column(spark, ["  Ann ", "\tBo ", None], lambda df, c: cleanse.trim_columns(df, [c])) == \
        ["Ann", "\tBo", None]


def test_key_prefix_and_separator(spark):
    assert _one_column(spark, ["ERPAW00000007", "AW00000007", "AW00100000", None],
                       cleanse.strip_key_prefix, "AW", 3) == ["AW00000007", "AW00000007", "AW00100000", None]
    assert _one_column(spark, ["AW00100000"], cleanse.strip_key_prefix, "AW000", 3) == ["0100000"]
    assert _one_column(spark, ["AW-000-00007", None], cleanse.remove_key_separator) == ["AW00000007", None]


def test_product_key_split(spark):
    df = spark.createDataFrame([("AA-BB-ZZ-1234", "Bolt"), ("AB-CD", "x"), (None, "y")], "k string, nm string")
    full = cleanse.split_product_key(df, "k", "cat").collect()
    assert [(r.cat, r.k) for r in full] == [("AA_BB", "ZZ-1234"), ("AB_CD", ""), (None, None)]
    cut = cleanse.split_product_key(df, "k", "cat", "nm").collect()
    assert [r.k for r in cut] == ["ZZ-1", "", None]


def test_future_dates_and_precedence(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1900, 1, 1),), (None,)],
                               "d date")
    assert [r.d for r in cleanse.null_future_dates(df, "d", AS_OF).collect()] == \
        [None, dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]
    pairs = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, None)],
                                  "a string, b string")
    assert [r.g for r in pairs.select(cleanse.resolve_by_precedence("a", "b").alias("g")).collect()] == \
        ["Male", "Female", "n/a", "n/a"]


def test_keep_latest_nulls_last_and_ties(spark):
    rows = [(1, "b", dt.date(2024, 1, 1)), (1, "c", dt.date(2024, 3, 1)), (1, "a", None),
            (2, "z", None), (3, "y", dt.date(2024, 5, 1)), (3, "x", dt.date(2024, 5, 1)),
            (3, "x", dt.date(2024, 5, 1))]
    df = spark.createDataFrame(rows, "id long, v string, d date")
    got = sorted((r.id, r.v, r.d) for r in keep_latest(df, ["id"], "d").collect())
    assert got == [(1, "c", dt.date(2024, 3, 1)), (2, "z", None), (3, "x", dt.date(2024, 5, 1))]


def test_keep_latest_ignores_row_order_and_repeats(spark):
    rows = [(7, "q", dt.date(2020, 1, 1)), (7, "p", dt.date(2020, 1, 1)), (7, None, dt.date(2020, 1, 1))]
    a = keep_latest(spark.createDataFrame(rows, "id long, v string, d date"), ["id"], "d").collect()
    b = keep_latest(spark.createDataFrame(rows[::-1] * 3, "id long, v string, d date").repartition(5),
                    ["id"], "d").collect()
    assert a == b and a[0].v is None


def test_end_dates_half_open(spark):
    rows = [("K", 1, dt.datetime(2021, 1, 1)), ("K", 2, dt.datetime(2022, 1, 1)), ("K", 3, dt.datetime(2023, 1, 1)),
            (None, 4, dt.datetime(2020, 1, 1)), (None, 5, None)]
    df = spark.createDataFrame(rows, "k string, id int, s timestamp_ntz")
    got = {r.id: r.e for r in derive_end_dates(df.withColumn("e", F.lit(None)), ["k"], "s", "e", ["id"]).collect()}
    assert got == {1: dt.datetime(2022, 1, 1), 2: dt.datetime(2023, 1, 1), 3: None,
                   5: dt.datetime(2020, 1, 1), 4: None}


def test_enrich_left_multiplies_and_fills_nulls(spark):
    base = spark.createDataFrame([("AW1",), ("AW2",)], "key string")
    loc = spark.createDataFrame([("aw2 ", "DE"), ("AW2", "FR")], "cid string, cntry string")
    got = sorted((r.key, r.country) for r in enrich_left(base, "key", [(loc, "cid", {"country": "cntry"})]).collect())
    assert got == [("AW1", None), ("AW2", "DE"), ("AW2", "FR")]


def test_orphans_ignore_null_parent_keys(spark):
    child = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    parent = spark.createDataFrame([("A",), (None,)], "p string")
    assert [r.k for r in find_orphans(child, parent, "k", "p").collect()] == ["B"]
