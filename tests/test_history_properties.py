"""Random run sequences: sequential merges, the one-pass rebuild and a plain
Python simulation of the type-2 rules agree."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.operators.history import rebuild_versions
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse

SCHEMA = "symbol string, date date, close double, price_change double, rsi_14 double, rsi_signal string"
DAY = dt.date(2025, 11, 20)
TIMES = [f"2025-12-{d:02d} 18:00:00" for d in range(1, 10)]

runs_strategy = st.lists(
    st.dictionaries(
        st.sampled_from(["A", "B", "C", "D"]),
        st.tuples(st.sampled_from([10.0, 20.0, None]), st.sampled_from(["Overbought", "Oversold"])),
        max_size=4,
    ),
    min_size=1,
    max_size=5,
)


def simulate(runs):
    open_, versions = {}, []
    for t, src in zip(TIMES, runs):
        for k in list(open_):
            if k not in src:
                v = open_.pop(k)
                versions.append((k, v[0], v[1], v[2], t))
        for k, (rsi, label) in src.items():
            cur = open_.get(k)
            if cur is not None and cur[0] == rsi and cur[1] == label:
                continue
            if cur is not None:
                versions.append((k, cur[0], cur[1], cur[2], t))
            open_[k] = (rsi, label, t)
    versions += [(k, v[0], v[1], v[2], None) for k, v in open_.items()]
    return sorted(versions, key=repr)


def as_tuples(df):
    out = []
    for r in df.collect():
        out.append((r.symbol, r.rsi_14, r.rsi_signal, str(r.valid_from), None if r.valid_to is None else str(r.valid_to)))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None)
@given(runs_strategy)
def test_merges_rebuild_and_simulation_agree(spark, runs):
    want = simulate(runs)
    table = rf.signal_history_table(Warehouse.fresh(spark, "prop"), buckets=4)
    tagged = []
    for i, (t, src) in enumerate(zip(TIMES, runs)):
        rows = [(k, DAY, 1.0, 0.0, rsi, label) for k, (rsi, label) in src.items()]
        table.merge(spark.createDataFrame(rows, SCHEMA), t)
        tagged += [(i + 1, *r) for r in rows]
    assert as_tuples(table.read()) == want
    runs_df = spark.createDataFrame([(i + 1, t, i + 1) for i, t in enumerate(TIMES[: len(runs)])],
                                    "run_id bigint, run_ts string, ordinal int").withColumn(
        "run_ts", F.col("run_ts").cast("timestamp_ntz"))
    sources = spark.createDataFrame(tagged, "run_id bigint, " + SCHEMA)
    rebuilt = rebuild_versions(sources, runs_df, ["symbol", "date"], ["rsi_14", "rsi_signal"])
    assert as_tuples(rebuilt) == want
