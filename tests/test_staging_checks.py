"""Cleaning rule, checks, symbol lists and all-or-nothing loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import quality
from barlake.operators.staging import STAGING_VIEW_SQL, rejected_bars, staged_bars
from barlake.plans import ingest as ing
from barlake.plans import refresh as rf
from barlake.plans.tables import EmptyLoadError, Warehouse
from barlake.schemas import RAW_BARS
from barlake.sources.universe import symbol_universe

TS = "2025-11-24 18:30:00"
D = dt.date(2025, 11, 20)
NAN = float("nan")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_BARS)


CASES = [
    ("ok", (D, 10.0, 12.0, 9.0, 11.0, 100.0), True),
    ("open0", (D, 0.0, 12.0, 9.0, 11.0, 100.0), False),
    ("lowneg", (D, 10.0, 12.0, -9.0, 11.0, 100.0), False),
    ("highnull", (D, 10.0, None, 9.0, 11.0, 100.0), False),
    ("vol-1", (D, 10.0, 12.0, 9.0, 11.0, -1.0), False),
    ("volnull", (D, 10.0, 12.0, 9.0, 11.0, None), False),
    ("vol0", (D, 10.0, 12.0, 9.0, 11.0, 0.0), True),
    ("high8", (D, 10.0, 8.0, 9.0, 11.0, 100.0), False),
    ("flat", (D, 10.0, 10.0, 10.0, 10.0, 100.0), True),
    ("closeabove", (D, 10.0, 12.0, 9.0, 20.0, 100.0), True),
    ("datenull", (None, 10.0, 12.0, 9.0, 11.0, 100.0), False),
]


def test_cleaning_rule_and_complement(spark):
    rows = [(name, *vals) for name, vals, _ in CASES] + [(None, D, 10.0, 12.0, 9.0, 11.0, 100.0)]
    df = raw(spark, rows)
    kept = {r.symbol for r in staged_bars(df, TS).collect()}
    assert kept == {name for name, _, keep in CASES if keep} | {None}
    ok = staged_bars(df, TS).filter("symbol = 'ok'").first()
    assert ok.daily_range == 3 and ok.daily_return_pct == pytest.approx(10)
    assert staged_bars(df, TS).count() + rejected_bars(df).count() == df.count()


def test_staging_view_sql_equals_function(spark):
    wh = Warehouse.fresh(spark, "view")
    rows = [(name, *vals) for name, vals, _ in CASES]
    ing.load_raw(wh, raw(spark, rows), allow_empty=True)
    view = wh.publish_view(STAGING_VIEW_SQL.format(raw=wh.qualified("raw", "stock_prices"), run_ts=TS), "staging", "v")
    fn = staged_bars(raw(spark, rows), TS)
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, fn.collect()))


def test_nan_close_becomes_null_and_is_dropped(spark):
    from barlake.sources.quotes import normalize_bars

    schema = ("run_id bigint, batch_id bigint, symbol string, attempt int, bar_ts timestamp_ntz, open double, "
              "high double, low double, close double, volume bigint, adj_close double")
    ts = dt.datetime(2025, 11, 20, 20, 0)
    landed = spark.createDataFrame([(1, 1, "N", 1, ts, 10.0, 12.0, 9.0, NAN, 5, None)], schema)
    n = normalize_bars(landed).first()
    assert n.close is None and n.date == D and n.volume == 5.0
    assert staged_bars(normalize_bars(landed).drop("run_id", "batch_id"), TS).count() == 0


def test_checks_count_nulls_and_keys(spark):
    rows = [("A", D, 10.0, 12.0, 9.0, 11.0, 1.0)] * 2 + [(None, D, 10.0, 12.0, 9.0, 11.0, 1.0),
                                                         ("B", None, 10.0, 12.0, 9.0, 11.0, 1.0)]
    df = raw(spark, rows)
    pk = {(r.symbol, r.date): r.occurrences for r in quality.primary_key_violations(df).collect()}
    assert pk == {("A", D): 2, (None, D): 1, ("B", None): 1}
    report = {(r.table_name, r.column_name): r.failures for r in rf.check_suite(df, staged_bars(df, TS)).collect()}
    assert report[("raw.stock_prices", "symbol")] == 1 and report[("raw.stock_prices", "date")] == 1
    assert report[("staging.stg_stock_prices", "symbol")] == 1
    assert report[("raw.stock_prices", "symbol,date")] == 3
    starter = spark.createDataFrame([(1,), (None,)], "id int")
    assert quality.not_null_report(starter, "t", ["id"]).first().failures == 1
    assert quality.duplicate_values(starter, "id").count() == 0
    assert starter.filter(F.col("id") == 1).count() == 1
    with pytest.raises(quality.EmptyTableError):
        quality.require_rows(df.limit(0))


def test_symbol_list_split(spark):
    # made-up symbol lists for the test
    b = spark.createDataFrame([(1, 1, " AAA, BBB,,"), (2, 1, "x, ,abc,ABC,abc ,"), (3, 2, "Q")],
                              "batch_id bigint, run_id bigint, symbol_list string")
    got = sorted(tuple(r) for r in symbol_universe(b, 1).collect())
    assert got == [(1, 1, "AAA"), (1, 2, "BBB"), (2, 1, "x"), (2, 2, "abc"), (2, 3, "ABC"), (2, 4, "abc")]


def test_failed_and_empty_loads_keep_previous_table(spark):
    wh = Warehouse.fresh(spark, "atomic")
    first = raw(spark, [("A", D, 10.0, 12.0, 9.0, 11.0, 1.0)] * 3)
    ing.load_raw(wh, first)
    # made-up failure for the test: a load whose second part raises
    second = raw(spark, [("B", D, 10.0, 12.0, 9.0, 11.0, 1.0), ("C", D, 10.0, 12.0, 9.0, 11.0, 1.0)])
    failing = second.repartition(2, "symbol").withColumn(
        "symbol", F.when(F.col("symbol") == "C", F.raise_error(F.lit("stop"))).otherwise(F.col("symbol"))
    )
    with pytest.raises(Exception):
        ing.load_raw(wh, failing)
    assert wh.read("raw", "stock_prices").count() == 3
    with pytest.raises(EmptyLoadError):
        ing.load_raw(wh, first.limit(0))
    assert wh.read("raw", "stock_prices").count() == 3
    too_long = raw(spark, [("ABCDEFGHIJK", D, 10.0, 12.0, 9.0, 11.0, 1.0)])
    with pytest.raises(Exception):
        ing.load_raw(wh, too_long)
    assert wh.read("raw", "stock_prices").count() == 3
    ing.load_raw(wh, first.limit(0), allow_empty=True)
    assert wh.read("raw", "stock_prices").count() == 0
