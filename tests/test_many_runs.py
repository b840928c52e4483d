"""Jobs over many runs against plain Python on the same staged bars."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.plans import jobs
from barlake.sources import live
from barlake.sources.landing import Landing
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def staged(spark, folder):
    """For every run, its staged bars by symbol and day: the last in bar order."""
    landing = Landing(spark, folder)
    runs = defaultdict(dict)
    for r in jobs.staged_of_runs(landing, landing.run_ids()).collect():
        own, key = runs[r.run_id], (r.symbol, r.date)
        order = (r.close, r.open, r.high, r.low, -1 if r.volume is None else r.volume)
        if key not in own or order > own[key][0]:
            own[key] = (order, r.close)
    return {run: {k: close for k, (_, close) in own.items()} for run, own in runs.items()}


def series(closes):
    out = defaultdict(list)
    for (symbol, date), close in sorted(closes.items(), key=lambda x: (x[0][0] or "", x[0][1])):
        out[symbol].append((date, close))
    return out


def rsi_of(closes):
    out, changes = [], [0.0] + [b - a for a, b in zip(closes, closes[1:])]
    for k in range(len(closes)):
        own = changes[max(0, k - 13) : k + 1]
        gain, loss = (sum(max(s * x, 0.0) for x in own) / len(own) for s in (1, -1))
        out.append(100.0 if loss == 0 else 100 - 100 / (1 + gain / loss))
    return out


def near(a, b):
    return a is b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7))


def rows_of(frame, columns):
    return sorted(map(repr, frame.select(columns).collect()))


def test_live_service_is_called_once_per_attempt(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def service(request, call):  # made-up answers
        with open(os.path.join(calls, request["symbol"]), "a") as f:
            f.write(str(call))
        if request["symbol"] == "FAILS" or (request["symbol"], call) == ("LATER", 1):
            raise live.QuoteError("no answer")
        return [] if request["symbol"] == "NONE" else [{"bar_ts": None, "close": 1.5, "volume": 3}]

    rows = [(1, k, s) for k, s in enumerate(["GOOD", "NONE", "FAILS", "LATER"])]
    requests = spark.createDataFrame(rows, "batch_id long, position int, symbol string")
    answers = live.fetch_items(requests, service, str(tmp_path / "answers"), wait=0.0)
    status = {r.symbol: (r.attempts, r.outcome, r.status, r.bars, r.message) for r in live.item_status(answers).collect()}
    assert status == {
        "GOOD": (1, "ok", "loaded", 1, None), "NONE": (1, "empty", "skipped", 0, None),
        "FAILS": (2, "error", "skipped", 0, "no answer"), "LATER": (2, "ok", "loaded", 1, None),
    }
    bars = live.landing_rows(answers, 7).select("run_id", "symbol", "attempt", F.col("close")).collect()
    assert sorted(map(tuple, bars)) == [(7, "GOOD", 1, 1.5), (7, "LATER", 2, 1.5)]
    assert {p.name: p.read_text() for p in calls.iterdir()} == {"GOOD": "1", "NONE": "1", "FAILS": "12", "LATER": "12"}
