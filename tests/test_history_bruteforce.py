"""Price history over every load run against a plain-Python type-2 merge."""

import pytest

from barlake.plans import jobs
from barlake.sources.landing import Landing
from tests.compare import assert_same_bag
from tests.conftest import data_dir

TRACKED = ("close", "volume", "high", "low")


def python_history(runs):
    """runs: [(run_ts, [staged row dicts])] in run order."""
    open_, closed = {}, []
    for ts, rows in runs:
        src = {}
        for r in sorted(rows, key=lambda r: (r["close"], r["open"], r["high"], r["low"], r["volume"])):
            src[(r["symbol"], r["date"])] = r
        for key in list(open_):
            if key not in src:
                v = open_.pop(key)
                closed.append({**v, "valid_to": ts})
        for key, r in src.items():
            cur = open_.get(key)
            if cur is not None and all(cur[c] == r[c] for c in TRACKED):
                continue
            if cur is not None:
                closed.append({**cur, "valid_to": ts})
            open_[key] = {**r, "updated_at": ts, "valid_from": ts, "valid_to": None}
    return closed + list(open_.values())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_history_matches_python_merge(spark, sf):
    folder = data_dir(sf)
    landing = Landing(spark, folder)
    runs = []
    for run in landing.runs():
        rows = [r.asDict() for r in jobs.staged_of_run(landing, run).collect()]
        runs.append((rows[0]["loaded_at"] if rows else None, rows))
    want = python_history(runs)
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "daily_range", "daily_return_pct",
            "loaded_at", "updated_at", "valid_from", "valid_to"]
    got = jobs.price_history(spark, folder)
    assert got.select("scd_id").distinct().count() == got.count()
    assert_same_bag([tuple(r) for r in got.select(*cols).collect()], [tuple(v[c] for c in cols) for v in want])


def test_one_pass_rebuild_equals_sequential_merges(spark):
    folder = data_dir("odd")
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "daily_range", "daily_return_pct",
            "loaded_at", "scd_id", "updated_at", "valid_from", "valid_to"]
    a = jobs.build_price_history(spark, folder)
    b = jobs.build_price_history(spark, folder, sequential=True)
    from barlake.plans import refresh as rf

    ra = [tuple(r) for r in rf.price_history_table(a).read().select(*cols).collect()]
    rb = [tuple(r) for r in rf.price_history_table(b).read().select(*cols).collect()]
    assert_same_bag(ra, rb)


def test_signal_history_rebuild_equals_sequential_merges(spark):
    from barlake.plans import refresh as rf
    from barlake.plans.tables import Warehouse

    landing = Landing(spark, data_dir("odd"))
    a = rf.signal_history_table(Warehouse.fresh(spark, "sa"))
    b = rf.signal_history_table(Warehouse.fresh(spark, "sb"))
    last = landing.runs()[-1].run_id
    jobs._rebuild_runs(a, landing, last, jobs._signal_sources)
    jobs._merge_runs(b, landing, last, jobs._signal_sources)
    assert_same_bag([tuple(r) for r in a.read().collect()], [tuple(r) for r in b.read().collect()])
