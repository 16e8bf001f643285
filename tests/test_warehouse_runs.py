"""One writing run at a time, and removal of what the newest warehouse doesn't need."""

from __future__ import annotations

import json
import threading
import time

import pytest

from salesmart.plans import build as buildmod
from salesmart.plans import jobs
from salesmart.sources.run_lock import RunLockedError
from salesmart.sources.warehouse import StaleRunError, Warehouse
from tests.test_pipeline import row, tiny_feed


def test_one_of_many_runs_takes_an_expired_lease(spark, tmp_path):
    root = str(tmp_path / "wh")
    Warehouse(spark, root).fs.create_new(f"{root}/_leases/00000007.json", json.dumps({"owner": "crashed", "expires": time.time() - 1}))
    start, inside, refused, leave = threading.Barrier(8), [], [], threading.Event()

    def enter(name):
        wh = Warehouse(spark, root)
        start.wait()
        try:
            with wh.lock(name):
                inside.append(name)
                leave.wait(30)
        except RunLockedError:
            refused.append(name)
            if len(refused) == 7:
                leave.set()

    runs = [threading.Thread(target=enter, args=(f"run{i}",)) for i in range(8)]
    for r in runs:
        r.start()
    for r in runs:
        r.join()
    assert len(inside) == 1 and len(refused) == 7
    with Warehouse(spark, root).lock():  # released
        pass


def test_lease_is_renewed_and_a_lost_one_publishes_nothing(spark, tmp_path):
    root = str(tmp_path / "wh")
    wh, other = Warehouse(spark, root), Warehouse(spark, root)
    buildmod.init_warehouse(spark, wh)
    with wh.lock(ttl_seconds=0.9):
        time.sleep(2)  # more than twice the lease
        with pytest.raises(RunLockedError):
            other.lock().__enter__()
        with wh.lock():  # the holder's own code may enter again
            run = wh.begin()
        wh.held._done.set()  # as if this run stood still
        wh.held._beat.join()
        time.sleep(1)
        with other.lock():
            with pytest.raises(RunLockedError, match="taken over"):
                run.publish()
    assert wh.snapshot()["info"] == {"step": "init"}


def test_runs_on_an_old_base_publish_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    buildmod.init_warehouse(spark, wh)
    early, late = wh.begin(), wh.begin()
    early.version += 1
    late.publish()
    with pytest.raises(StaleRunError):
        early.publish()


def test_clean_up_waits_for_running_loads(spark, tmp_path):
    root = str(tmp_path / "wh")
    with Warehouse(spark, root).lock():
        with pytest.raises(RunLockedError):
            Warehouse(spark, root).clean_up()


def test_cleanup_job(spark, sf0001):
    sizes = {r.table_name: r.row_count for r in jobs.daily_load(spark, sf0001).collect()}
    got = jobs.warehouse_cleanup(spark, sf0001).collect()
    assert {r.table_name: r.row_count for r in got} == sizes
    assert {r.leftover_files for r in got} == {0}


def test_withdrawn_deliveries_are_kept(spark, tmp_path):
    from pyspark.sql import functions as F

    from salesmart.plans.restate import restate
    from salesmart.sources.feed import Feed

    # The second delivery is a made-up correction of the first.
    first, second = tiny_feed(spark, [row("O1", "P1", "A")]), tiny_feed(spark, [row("O1", "P1", "A", sales="12.00")], 2)
    corrected = second.manifest.withColumn("file_name", F.lit("landing/t/orders_1_v2.csv"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    restate(wh, Feed(first.lines.unionByName(second.lines), first.manifest.unionByName(corrected)), buildmod.run_time())
    assert [(r.delivery_id, r.replaced_by) for r in wh.read("withdrawn_deliveries").collect()] == [(1, 2)]
    assert [r.sales for r in wh.read("fact_sales").collect()] == [12.0]
