"""Properties: RSI bounds, independence of input order and partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.operators.indicators import technical_indicators
from barlake.operators.staging import staged_bars
from barlake.schemas import RAW_BARS

TS = "2026-01-05 18:30:00"

bar_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "^X"]),
        st.integers(0, 40),
        st.integers(1, 400),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=120,
)


def rows_of(spec):
    base = dt.date(2025, 1, 6)
    out = []
    for sym, day, quarter, repeat in spec:
        c = quarter / 4
        out += [(sym, base + dt.timedelta(days=day), c, c + 0.5, c, c, 10.0 * quarter)] * (repeat + 1)
    return out


@settings(max_examples=8, deadline=None)
@given(bar_rows)
def test_order_and_partitioning_do_not_matter(spark, spec):
    rows = rows_of(spec)
    df = spark.createDataFrame(rows, RAW_BARS)
    a = technical_indicators(staged_bars(df.repartition(1), TS), TS)
    b = technical_indicators(staged_bars(spark.createDataFrame(rows[::-1], RAW_BARS).repartition(7), TS), TS)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb and len(ra) == len(rows)
    assert all(0.0 <= r.rsi_14 <= 100.0 for r in a.collect())
