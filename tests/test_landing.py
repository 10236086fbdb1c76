"""Reading landed files: header binding by name, exact line numbers, and the landing stream.

File contents are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripgrid.plans.ingestion import TripStore, ingest_files
from tripgrid.sources import landing, sinks
from tripgrid.streaming import landing_stream, totals

HEADER = "region;origin_coord;destination_coord;datetime;datasource"


def write(folder, name, header, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "".join(r + "\n" for r in rows))


def uploads(spark, names):
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "upload_id bigint, file_name string")


def test_fields_bind_by_header_name_and_empty_is_null(spark):
    d = tempfile.mkdtemp(prefix="tripgrid-test-")
    write(d, "a.csv", HEADER, ["Norvale;POINT (3 61);POINT (4 62);14/03/2024 07:45;city_cab", " Norvale ;;POINT (1 2);;x"])
    write(d, "b.csv", "datasource;datetime;region;destination_coord;origin_coord",
          ["hill_bus;02/11/2023 18:20;Eskby;POINT (3 4);POINT (1 2)"])
    got = landing.read_landed_lines(spark, d, uploads(spark, ["a.csv", "b.csv"])).orderBy("upload_id", "line_no").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "Norvale", "POINT (3 61)", "POINT (4 62)", "14/03/2024 07:45", "city_cab"),
        (1, 2, " Norvale ", None, "POINT (1 2)", None, "x"),
        (2, 1, "Eskby", "POINT (1 2)", "POINT (3 4)", "02/11/2023 18:20", "hill_bus"),
    ]


def test_byte_order_mark_before_the_header_is_ignored(spark):
    d = tempfile.mkdtemp(prefix="tripgrid-test-")
    write(d, "a.csv", "\ufeff" + HEADER, ["Norvale;POINT (3 61);POINT (4 62);14/03/2024 07:45;city_cab"])
    got = landing.read_landed_lines(spark, d, uploads(spark, ["a.csv"])).collect()
    assert [(r.region, r.datasource) for r in got] == [("Norvale", "city_cab")]


# Files of three layouts, made up for the tests: further columns, quotes, a line that stops early, an empty line.
MIXED = {
    "a.csv": (HEADER, ["Norvale;POINT (3 61);POINT (4 62);14/03/2024 07:45;city_cab"]),
    "b.csv": ("fare;datetime;origin_coord;note;region;destination_coord;datasource;seats",
              ['7;14/03/2024 07:46;POINT (3 61);"a;""b""";"Nor;vale";POINT (4 62);city_cab;2', "", "7;14/03/2024 07:45;POINT (3 61);;Norvale"]),
    "c.csv": ("region;origin_coord;destination_coord;when", ["Norvale;POINT (3 61);POINT (4 62);14/03/2024 07:45"]),
}


def test_files_of_any_layout_are_read_from_one_folder(spark):
    d = tempfile.mkdtemp(prefix="tripgrid-test-")
    for name, (header, rows) in MIXED.items():
        write(d, name, header, rows)
    lines, rejected = landing.bind_lines(landing.read_lines(spark, d), uploads(spark, list(MIXED)), reject=True)
    assert sorted(map(tuple, lines.collect())) == [
        (1, 1, "Norvale", "POINT (3 61)", "POINT (4 62)", "14/03/2024 07:45", "city_cab"),
        (2, 1, "Nor;vale", "POINT (3 61)", "POINT (4 62)", "14/03/2024 07:46", "city_cab"),
        (2, 3, "Norvale", "POINT (3 61)", None, "14/03/2024 07:45", None),
    ]
    assert [(r.upload_id, r.missing_fields) for r in rejected.collect()] == [(3, ["datetime", "datasource"])]


def test_a_stream_over_mixed_files_equals_one_read_of_the_folder(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    up, found = uploads(spark, list(MIXED)), []
    for way in ("stream", "read"):
        store = TripStore(*(f"{root}/{way}/{t}" for t in ("bronze", "silver", "quarantine")), rejected=f"{root}/{way}/rejected")
        os.makedirs(f"{root}/{way}/landing")
        for name, (header, rows) in MIXED.items():
            write(f"{root}/{way}/landing", name, header, rows)
            if way == "stream":
                landing_stream.ingest_landing_stream(spark, f"{root}/{way}/landing", up, store, f"{root}/checkpoint").awaitTermination()
        if way == "read":
            ingest_files(spark, f"{root}/{way}/landing", up, store, on_invalid="quarantine")
        tables = sinks.read_bronze(spark, store.bronze), sinks.read_quarantine(spark, store.quarantine), spark.read.parquet(store.rejected)
        found.append([sorted(map(str, table.collect())) for table in tables])
    assert found[0] == found[1] and list(map(len, found[0])) == [2, 1, 1]


def test_the_result_of_an_ingest_does_not_read_the_landed_files_again(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    os.makedirs(f"{root}/landing")
    for name, (header, rows) in MIXED.items():
        write(f"{root}/landing", name, header, rows)
    store = TripStore(*(f"{root}/{t}" for t in ("bronze", "silver", "quarantine")), rejected=f"{root}/rejected")
    written = ingest_files(spark, f"{root}/landing", uploads(spark, list(MIXED)), store, on_invalid="quarantine")
    assert written.count() == 2
    assert not [path for path in written.inputFiles() if "/landing/" in path]


def test_missing_header_field_fails_the_read(spark):
    d = tempfile.mkdtemp(prefix="tripgrid-test-")
    write(d, "a.csv", "region;origin_coord;destination_coord;when;datasource", ["A;B;C;D;E"])
    with pytest.raises(Exception, match="lacks header field 'datetime'"):
        landing.read_landed_lines(spark, d, uploads(spark, ["a.csv"])).collect()


def test_line_numbers_survive_file_splits(spark):
    d = tempfile.mkdtemp(prefix="tripgrid-test-")
    rows = [f"R{i};POINT ({i} 1);POINT (1 {i});01/01/2024 10:00;s{i % 7}" for i in range(1, 3001)]
    write(d, "big.csv", HEADER, rows)
    write(d, "small.csv", HEADER, rows[:5])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = landing.read_landed_lines(spark, d, uploads(spark, ["big.csv", "small.csv"]))
        got = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3005
    assert all(r.region == f"R{r.line_no}" for r in got)


def test_stream_restart_gives_the_uninterrupted_tables(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    watched, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    os.makedirs(watched)
    files = [f"u{i}.csv" for i in range(4)]
    up = uploads(spark, files)
    store = TripStore(bronze=f"{root}/bronze", silver=f"{root}/silver", quarantine=f"{root}/quarantine")
    good = "A;POINT (1 2);POINT (3 4);01/01/2024 10:00;s"
    for name in files[:2]:
        write(watched, name, HEADER, [good, good, "B;bad;POINT (3 4);01/01/2024 10:00;s"])
    landing_stream.ingest_landing_stream(spark, watched, up, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    # Simulate a stop after the last batch's writes but before its commit was recorded.
    commits = sorted(os.listdir(f"{checkpoint}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(f"{checkpoint}/commits/{last}")
    if os.path.exists(f"{checkpoint}/commits/.{last}.crc"):
        os.remove(f"{checkpoint}/commits/.{last}.crc")
    for name in files[2:]:
        write(watched, name, HEADER, [good])
    landing_stream.ingest_landing_stream(spark, watched, up, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    bronze = sinks.read_bronze(spark, store.bronze)
    assert sorted(r.upload_id for r in bronze.collect()) == [1, 1, 2, 2, 3, 4]
    assert sinks.read_silver(spark, store.silver).agg(F.sum("number_of_trips")).first()[0] == 6
    assert sinks.read_quarantine(spark, store.quarantine).count() == 2


def test_streaming_totals_equal_batch_counts(spark):
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    watched = f"{root}/landing"
    os.makedirs(watched)
    files = [f"u{i}.csv" for i in range(3)]
    rows = {0: ["A;POINT (1 2);POINT (3 4);01/01/2024 10:00;x", "A;POINT (1 2);POINT (3 4);02/01/2024 11:00;y"],
            1: ["A;POINT (1 2);POINT (3 4);01/01/2023 10:00;z", "B;POINT (1 2);POINT (3 4);05/01/2024 10:00;x"],
            2: ["A;POINT (1 2);POINT (3 4);02/01/2024 11:00;a"]}
    for i, name in enumerate(files):
        write(watched, name, HEADER, rows[i])
    up = uploads(spark, files)
    store = TripStore(bronze=f"{root}/bronze", silver=f"{root}/silver", quarantine=f"{root}/quarantine")
    log, silver, path = f"{root}/log", f"{root}/silver-totals", f"{root}/latest"
    landing_stream.ingest_landing_stream(spark, watched, up, store, f"{root}/ck1", max_files_per_trigger=1,
                                         trip_log=log).awaitTermination()
    landing_stream.latest_datasource_stream(spark, log, path, f"{root}/ck2", max_files_per_trigger=1).awaitTermination()
    latest = {r.region: (r.latest_trip_datetime.day, r.latest_datasource)
              for r in totals.read_changed_totals(spark, path, ["region"]).collect()}
    assert latest == {"A": (2, "a"), "B": (5, "x")}
    landing_stream.silver_totals_stream(spark, log, silver, f"{root}/ck3", max_files_per_trigger=1).awaitTermination()
    current = totals.read_changed_totals(spark, silver, ["region", "origin_latitude", "origin_longitude",
                                                         "destiny_latitude", "destiny_longitude", "period_of_day"])
    assert {r.region: r.number_of_trips for r in current.collect()} == {"A": 4, "B": 1}


def test_hourly_and_late_counts_hold_every_trip(spark):
    # Spark filters late rows against the watermark of the previous micro-batch,
    # so the late trip arrives in the third file, one file per micro-batch.
    root = tempfile.mkdtemp(prefix="tripgrid-test-")
    watched = f"{root}/landing"
    os.makedirs(watched)
    files = {
        "first.csv": ["A;POINT (1 2);POINT (3 4);10/04/2024 10:05;x", "B;POINT (1 2);POINT (3 4);10/04/2024 11:00;x"],
        "second.csv": ["A;POINT (1 2);POINT (3 4);10/04/2024 10:55;x"],
        "third.csv": ["A;POINT (1 2);POINT (3 4);01/01/2024 10:00;late", ";POINT (1 2);POINT (3 4);01/01/2024 10:40;late",
                      "A;POINT (1 2);POINT (3 4);01/01/2024 10:59;late", "A;POINT (1 2);POINT (3 4);10/04/2024 10:30;x",
                      "A;POINT (1 2);POINT (3 4);05/04/2024 09:00;x"],
    }
    for i, (name, rows) in enumerate(files.items()):
        header = HEADER if i != 1 else "datasource;datetime;region;destination_coord;origin_coord"
        if i == 1:
            rows = [";".join(reversed_fields(r)) for r in rows]
        write(watched, name, header, rows)
        os.utime(f"{watched}/{name}", (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))
    store = TripStore(bronze=f"{root}/bronze", silver=f"{root}/silver", quarantine=f"{root}/quarantine")
    log = f"{root}/log"
    landing_stream.ingest_landing_stream(spark, watched, uploads(spark, list(files)), store, f"{root}/ck0",
                                         max_files_per_trigger=1, trip_log=log).awaitTermination()
    path = f"{root}/hourly"
    landing_stream.hourly_window_counts_stream(spark, log, path, f"{root}/ck", watermark="30 days",
                                               max_files_per_trigger=1).awaitTermination()
    current = totals.read_changed_totals(spark, path, ["region", "hour_start"])
    got = {(r.region, r.hour_start.isoformat()): r.trips for r in current.collect()}
    assert got == {("A", "2024-04-10T10:00:00"): 3, ("B", "2024-04-10T11:00:00"): 1,
                   ("A", "2024-04-05T09:00:00"): 1}
    late = {(r.region, r.hour_start.isoformat()): r.trips for r in landing_stream.late_hourly_counts(spark, log, path).collect()}
    assert late == {("A", "2024-01-01T10:00:00"): 2}
    assert sum(got.values()) + sum(late.values()) == sinks.read_bronze(spark, store.bronze).count()


def reversed_fields(row):
    region, origin, destination, when, source = row.split(";")
    return [source, when, region, destination, origin]
