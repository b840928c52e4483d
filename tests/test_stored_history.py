"""Jobs on a stored history: nothing is rebuilt, archives grow, lost files are errors."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barlake.plans import ingest as ing
from barlake.plans import jobs
from barlake.plans import refresh as rf
from barlake.plans.tables import Warehouse
from barlake.sources.landing import Landing
from tests.compare import assert_same_bag
from tests.conftest import data_dir


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_two_archive_rounds_lose_nothing(spark, folder):
    wh = jobs.build_price_history(spark, folder)
    whole = rows(jobs.price_history(spark, folder, warehouse=wh))
    times = sorted({r[-1] for r in whole if r[-1] is not None})
    assert len(times) >= 3
    for cut in (times[1], times[2]):
        now = str(cut.replace(year=cut.year + 1))
        kept = rows(jobs.history_purge(spark, folder, now=now, warehouse=wh))
        assert all(r[-1] is None or r[-1] >= cut for r in kept)
        archive = rows(jobs.history_archive(spark, folder, now=now, warehouse=wh))
        assert {r[-1] for r in archive} == {t for t in times if t < cut}
        assert_same_bag(kept + archive, whole)
    assert wh.list_tables("snapshots").where("kind = 'table'").count() == 2


def test_queries_read_the_stored_history(spark, folder):
    wh = jobs.build_price_history(spark, folder, 2)
    stored = jobs.price_history(spark, folder, warehouse=wh).toPandas()
    assert len(stored) == jobs.price_history(spark, folder, 2).count()
    assert jobs.history_current(spark, folder, warehouse=wh).count() == stored.valid_to.isna().sum()
    closed = jobs.history_closed(spark, folder, warehouse=wh).toPandas()
    assert len(closed) == stored.valid_to.notna().sum() > 0
    nights = closed.valid_to.dt.normalize() - closed.valid_from.dt.normalize()
    assert (closed.days_valid == nights.dt.days).all()
    changes = jobs.bar_changes(spark, folder, warehouse=wh).groupBy("change").count().collect()
    changes = {r.change: r["count"] for r in changes}
    assert changes["insert"] + changes.get("update", 0) == len(stored)
    assert changes.get("delete", 0) + changes.get("update", 0) == len(closed)


def test_reset_lists_what_remains(spark, folder):
    wh = jobs.build_price_history(spark, folder, 2)
    ing.ingest_run(wh, Landing(spark, folder), 2)
    jobs.history_reset(spark, folder, warehouse=wh)
    left = {(r.layer, r.name) for r in wh.read(*jobs.REMAINING_TABLES).collect()}
    assert left == {("raw", "stock_prices"), ("quality", "load_report")}


@pytest.mark.parametrize("buckets", [None, 4])
def test_lost_open_versions_are_an_error(spark, folder, buckets):
    landing = Landing(spark, folder)
    table = rf.price_history_table(Warehouse.fresh(spark), buckets)
    source = rf.price_history_source(jobs.staged_of_run(landing, landing.run(1)))
    table.merge(source, landing.run(1).run_ts)
    state = table.state()
    shutil.rmtree(f"{state.root}/merges/merge={state.open_merge}/state=open")
    with pytest.raises(AnalysisException):
        table.merge(source, landing.run(2).run_ts)


def test_a_merge_may_leave_nothing_open(spark, folder):
    landing = Landing(spark, folder)
    table = rf.price_history_table(Warehouse.fresh(spark))
    source = rf.price_history_source(jobs.staged_of_run(landing, landing.run(1)))
    table.merge(source, landing.run(1).run_ts)
    assert table.merge(source.limit(0), landing.run(2).run_ts).where("valid_to is null").count() == 0
    assert table.state().open_merge is None
    assert table.merge(source, landing.run(3).run_ts).where("valid_to is null").count() == source.count()


def test_copied_layer_holds_the_histories(spark, folder):
    wh = jobs.build_price_history(spark, folder, 2)
    copies = {r.name: r.n_rows for r in wh.copy_layer("snapshots", "snapshots_copy").collect()}
    assert copies == {"stock_prices_snapshot": jobs.price_history(spark, folder, warehouse=wh).count()}


def test_ingest_publishes_its_report(spark, folder):
    wh = Warehouse.fresh(spark)
    jobs.ingest_run(spark, folder, warehouse=wh)
    assert_same_bag(rows(wh.read(*ing.LOAD_REPORT)), rows(jobs.ingest_report(spark, folder)))


def test_backfill_drops_runs_that_are_empty_now(spark, folder, tmp_path):
    wh = Warehouse.fresh(spark)
    before = jobs.raw_backfill(spark, folder, warehouse=wh).groupBy("run_id").count().collect()
    before = {r.run_id: r["count"] for r in before}
    for name in ("load_runs", "symbol_batches", "fetch_attempts", "quote_landing"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "quote_landing":
            table = table.where("run_id != 2")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    after = jobs.raw_backfill(spark, str(tmp_path), [2, 3], wh).groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in after} == {k: n for k, n in before.items() if k != 2}


def test_sorted_table_with_very_many_copies(spark, folder, tmp_path):
    for name in ("load_runs", "symbol_batches", "fetch_attempts", "quote_landing"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "quote_landing":
            last = table.where("run_id = 6 and symbol = '^QMX' and close > 0 and volume >= 0 and bar_ts is not null")
            copies = last.limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(6000)))).drop("copy")
            table = table.unionByName(copies)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.sort_symbol_date(spark, str(tmp_path)).select("symbol", "date", "close").collect()
    keys = [tuple(r) for r in got]
    assert len(keys) > 6000 and keys == sorted(keys)
