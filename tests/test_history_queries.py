"""History-derived queries against pandas computations over the history."""

import math

import pandas as pd
import pytest

from barlake.plans import jobs
from barlake.sources.landing import Landing
from tests.compare import assert_same_bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def hist(spark, folder):
    return jobs.price_history(spark, folder).toPandas()


def test_current_and_as_of(spark, folder, hist):
    cur = jobs.history_current(spark, folder).toPandas()
    assert len(cur) == hist.valid_to.isna().sum()
    assert not cur.duplicated(["symbol", "date"]).any()
    t = pd.Timestamp(Landing(spark, folder).run(3).run_ts)
    want = hist[(hist.valid_from <= t) & (hist.valid_to.isna() | (hist.valid_to > t))]
    got = jobs.history_as_of(spark, folder).toPandas()
    assert sorted(got.scd_id) == sorted(want.scd_id)
    assert not got.duplicated(["symbol", "date"]).any()


def test_adjustments_and_revision_patterns(spark, folder, hist):
    h = hist.sort_values(["symbol", "date", "valid_from"])
    h["previous_close"] = h.groupby(["symbol", "date"]).close.shift(1)
    h["price_adjustment"] = h.close - h.previous_close
    got = jobs.price_adjustments(spark, folder).toPandas()
    cols = ["symbol", "date", "close", "previous_close", "price_adjustment", "valid_from"]

    def rows(df):
        return [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
                for r in df[cols].itertuples(index=False)]

    assert_same_bag(rows(got), rows(h))
    h["last"] = h.groupby(["symbol", "date"]).valid_from.transform("max") == h.valid_from
    rp = jobs.revision_patterns(spark, folder).toPandas().set_index("symbol")
    for sym, g in h.groupby("symbol"):
        adj = g.price_adjustment.dropna()
        r = rp.loc[sym]
        assert r.revisions == len(adj)
        assert r.revised_days == g[g.price_adjustment.notna()].date.nunique()
        assert r.deletions == (g["last"] & g.valid_to.notna()).sum()
        if len(adj):
            assert r.max_abs_adjustment == pytest.approx(adj.abs().max())
            assert r.mean_abs_adjustment == pytest.approx(adj.abs().mean())
        else:
            assert pd.isna(r.max_abs_adjustment) and pd.isna(r.mean_abs_adjustment)


def test_signal_status_labels(spark, folder):
    sig = jobs.rsi_signal_history(spark, folder).toPandas()
    st = jobs.signal_status(spark, folder).toPandas()
    assert len(st) == len(sig)
    assert (st.status == "CURRENT").sum() == sig.valid_to.isna().sum()
    assert set(st.status) <= {"CURRENT", "HISTORICAL"}


def test_quantiles_within_error_bound(spark):
    folder = data_dir("sf0.01")
    staged = jobs.staged_bars(spark, folder).toPandas()
    got = jobs.return_quantiles_approx(spark, folder).toPandas().set_index("symbol")
    for sym, g in staged.groupby("symbol"):
        values = g.daily_return_pct.to_numpy()
        n = len(values)
        r = got.loc[sym]
        assert r.bars == n and r.p05 <= r.p50 <= r.p95
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in set(values)
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            below = (values < v).sum()
            if not lo <= below <= hi:  # only where no value fits: the one whose repeats cover the quantile
                assert not any(lo <= (values < x).sum() <= hi for x in set(values))
                assert below <= q * n <= below + (values == v).sum()


def test_layers_and_copies(spark):
    folder = data_dir("sf0.001")
    pub = {(r.layer, r.name): (r.kind, r.n_rows) for r in jobs.publish_layers(spark, folder).collect()}
    assert pub[("raw", "stock_prices")] == ("table", jobs.ingest_run(spark, folder).count())
    assert pub[("staging", "stg_stock_prices")] == ("view", jobs.staged_bars(spark, folder).count())
    assert pub[("snapshots", "stock_prices_snapshot")][1] == jobs.price_history(spark, folder).count()
    copies = {r.name: r.n_rows for r in jobs.copy_layer(spark, folder).collect()}
    assert copies == {
        "stock_moving_averages": pub[("analytics", "stock_moving_averages")][1],
        "stock_rsi": pub[("analytics", "stock_rsi")][1],
        "stock_technical_indicators": pub[("analytics", "stock_technical_indicators")][1],
    }


def test_reset_starts_a_single_open_baseline(spark, folder):
    landing = Landing(spark, folder)
    run = landing.run()
    h = jobs.history_reset(spark, folder).toPandas()
    assert h.valid_to.isna().all()
    assert (h.valid_from == pd.Timestamp(run.run_ts)).all()
    assert not h.duplicated(["symbol", "date"]).any()
    staged = jobs.staged_bars(spark, folder).toPandas()
    assert len(h) == len(staged.drop_duplicates(["symbol", "date"]))


def test_freshness_flags_and_raises(spark):
    folder = data_dir("sf0.01")
    fresh = jobs.freshness_check(spark, folder).toPandas()
    assert (fresh.stale == (fresh.latest_date.isna() | (fresh.days_behind > 4))).all()
    with pytest.raises(RuntimeError):
        jobs.freshness_check(spark, folder, max_days=-1, raise_on_stale=True)
