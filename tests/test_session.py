"""Scratch locations and the append-only trip log."""

import datetime as dt
import os
import tempfile

from tripgrid.session import LISTING_TASKS, checkpoint_root, few_listing_tasks, scratch_path
from tripgrid.sources import sinks
from tripgrid.streaming.landing_stream import append_to_trip_log, landed_files_stream


def test_scratch_paths_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second
    assert first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_a_replayed_batch_is_logged_once(spark):
    log = tempfile.mkdtemp(prefix="tripgrid-test-") + "/log"
    trips = spark.createDataFrame(
        [("A", "x", 1.0, 2.0, 3.0, 4.0, dt.datetime(2024, 1, 1, 10), "Morning", 7)], sinks.BRONZE_SCHEMA)
    append_to_trip_log(trips, log, 0)
    append_to_trip_log(trips.union(trips), log, 0)
    append_to_trip_log(trips, log, 1)
    assert sorted(os.listdir(log)) == ["batch=0", "batch=1"]
    assert spark.read.parquet(log).count() == 2


def test_folders_are_listed_in_few_tasks(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(name)) == LISTING_TASKS < int(before)
    assert spark.conf.get(name) == before


def test_a_stream_lists_the_files_of_a_micro_batch_in_few_tasks(spark):
    folder = tempfile.mkdtemp(prefix="tripgrid-test-")
    os.mkdir(f"{folder}/landing")
    for i in range(LISTING_TASKS + 6):
        with open(f"{folder}/landing/{i}.csv", "w") as file:
            file.write("region\n")
    seen = []
    query = (landed_files_stream(spark, f"{folder}/landing").writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(query.runId) for stage in tracker.getJobInfo(job).stageIds]
    assert seen == [LISTING_TASKS + 6]
    assert max(stage.numTasks for stage in stages if stage) == LISTING_TASKS
