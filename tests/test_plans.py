"""Physical plan shape: the joins, pushdowns and limits the jobs rely on at scale."""

from tests.helpers import data_dir
from tripgrid.plans import stored_reports


def plan(df):
    """The formatted physical plan, as ``DataFrame.explain('formatted')`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_week_join_is_a_hash_join_not_a_nested_loop(spark):
    p = plan(stored_reports.weekly_average_by_region(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_box_report_joins_on_tiles_not_a_nested_loop(spark):
    p = plan(stored_reports.weekly_average_per_box(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_box_filter_reaches_the_parquet_scan(spark):
    p = plan(stored_reports.trips_in_box(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(origin_latitude" in p and "LessThanOrEqual(destiny_longitude" in p


def test_latest_trip_uses_a_group_limit_before_the_shuffle(spark):
    df = stored_reports.latest_trip_per_region(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan(df)


def test_datasource_reports_scan_the_trips_once(spark):
    for job in [stored_reports.latest_datasource_in_top_regions, stored_reports.latest_datasource_all_regions,
                stored_reports.region_datasource_share]:
        tree = plan(job(spark, data_dir("sf0.001"))).split("\n\n")[0]
        assert tree.count("Scan parquet") == 1


def test_stored_reports_run_without_python(spark):
    for job in [stored_reports.similar_trips, stored_reports.weekly_average_in_box,
                stored_reports.busiest_routes_per_region, stored_reports.cell_weekly_heatmap]:
        p = plan(job(spark, data_dir("sf0.001")))
        assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(stored_reports.region_trip_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<region:string>" in p
