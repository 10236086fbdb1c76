"""Analytical operators against brute-force answers on hand-built trips."""

import datetime as dt
import random


from tests.helpers import data_dir, duckdb_result
from tripgrid.operators import analytics, spatial
from tripgrid.plans import insights


def bronze(spark, rows):
    return spark.createDataFrame(
        rows, "region string, datasource string, origin_latitude double, origin_longitude double, "
              "destiny_latitude double, destiny_longitude double, trip_datetime timestamp_ntz, "
              "period_of_day string, upload_id bigint")


def test_hotspots_match_union_find(spark):
    rnd = random.Random(3)
    cells = [(round(rnd.randint(0, 12) / 10, 1), round(rnd.randint(0, 12) / 10, 1)) for _ in range(60)]
    rows = []
    for (lat, lon) in cells:
        for _ in range(rnd.choice([1, 3, 5])):
            rows.append(("R", "s", lat + 0.0000001, lon, 0.0, 0.0, dt.datetime(2024, 1, 1), "Dawn", 1))
    got = {(r.origin_latitude, r.origin_longitude): (r.hotspot_latitude, r.hotspot_longitude, r.hotspot_trips)
           for r in analytics.busy_cell_hotspots(bronze(spark, rows), min_trips=3).collect()}
    counts = {}
    for r in rows:
        key = (round(r[2], 1), round(r[3], 1))
        counts[key] = counts.get(key, 0) + 1
    busy = {k: v for k, v in counts.items() if v >= 3}
    parent = {k: k for k in busy}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for (a, b) in busy:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                n = (round(a + da / 10, 1), round(b + db / 10, 1))
                if n in busy:
                    ra, rb = find((a, b)), find(n)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for k in busy:
        members = [m for m in busy if find(m) == find(k)]
        head = min(members)
        expected[k] = (head[0], head[1], sum(busy[m] for m in members))
    assert got == expected


def test_distinct_estimates_within_ten_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.region: r for r in insights.approx_distinct_cells_by_region(spark, folder).collect()}
    _, rows = duckdb_result(folder, insights.EXACT_DISTINCT_CELLS_BY_REGION_SQL)
    for region, cells, routes, trips in rows:
        assert abs(got[region].cells - cells) <= 0.1 * cells
        assert abs(got[region].routes - routes) <= 0.1 * routes
        assert got[region].trips == trips


def test_sampled_average_is_close_for_large_regions(spark):
    folder = data_dir("sf0.1")
    est = {r.region: r.estimated_weekly_average
           for r in insights.sampled_weekly_average_by_region(spark, folder).collect()}
    _, rows = duckdb_result(folder, insights.EXACT_FRACTIONAL_WEEKLY_AVERAGE_BY_REGION_SQL)
    large = [(region, avg) for region, avg, trips in rows if trips >= 10_000]
    assert large
    for region, avg in large:
        assert abs(est[region] - avg) <= 0.15 * avg


def test_forecast_follows_a_linear_trend(spark):
    cal = spark.createDataFrame(
        [(dt.date(2024, 1, 7) + dt.timedelta(days=7 * i), dt.date(2024, 1, 13) + dt.timedelta(days=7 * i), i + 1)
         for i in range(20)], "start_date date, end_date date, number_of_the_week int")
    rows = []
    for week in range(12):
        day = dt.datetime(2024, 1, 8) + dt.timedelta(days=7 * week)
        rows += [("R", "s", 0.0, 0.0, 0.0, 0.0, day, "Dawn", 1)] * (10 + 2 * week)
    out = analytics.forecast_weekly_trips_by_region(bronze(spark, rows), cal, horizon=2).orderBy("weeks_ahead").collect()
    assert [round(r.forecast_trips, 6) for r in out] == [34.0, 36.0]
    assert out[0].week_start == dt.date(2024, 1, 7) + dt.timedelta(days=7 * 12)


def test_clusters_cover_every_trip(spark):
    folder = data_dir("sf0.01")
    clusters = insights.cluster_trip_origins(spark, folder, k=4).collect()
    _, rows = duckdb_result(folder, "select count(*) from trips_bronze")
    assert len({r.cluster for r in clusters}) == 4 and sum(r.trips for r in clusters) == rows[0][0]


def test_missing_region_suggestion_prefers_the_busiest_region(spark):
    t = bronze(spark, [("B", "s", 45.04, 7.6, 0.0, 0.0, dt.datetime(2024, 1, 1), "Dawn", 1)] * 2
               + [("A", "s", 45.0, 7.6, 0.0, 0.0, dt.datetime(2024, 1, 1), "Dawn", 1)] * 2)
    lines = spark.createDataFrame(
        [(1, 1, None, "POINT (7.61 44.96)"), (1, 2, "  ", "POINT (1 1)"), (1, 3, "A", "POINT (7.6 45)")],
        "upload_id bigint, line_no int, region string, origin_coord string")
    got = {r.line_no: (r.suggested_region, r.support) for r in analytics.infer_missing_regions(lines, t).collect()}
    # Cell (45.0, 7.6) holds two trips of A and two of B: the tie goes to the smaller text.
    assert got == {1: ("A", 2), 2: (None, None)}


def test_box_prefilter_never_drops_an_edge_trip(spark):
    rows = [("R", "s", lat, 14.54, 50.0, 10.0, dt.datetime(2024, 1, 1), "Dawn", 1)
            for lat in (49.95, 49.949, 53.549, 53.55)]
    kept = spatial.filter_box(bronze(spark, rows), 50.0, 14.5, 53.5, 9.8).select("origin_latitude").collect()
    assert sorted(r[0] for r in kept) == [49.95, 53.549]


def test_lag_percentiles_are_within_one_percent_of_the_exact_rank(spark):
    import math

    from tripgrid.plans import landed_lines

    folder = data_dir("sf0.01")
    got = {r.datasource: r for r in landed_lines.approx_lag_percentiles_by_datasource(spark, folder).collect()}
    _, rows = duckdb_result(folder, f"select datasource, list(lag_minutes order by lag_minutes) from ({landed_lines._LAGS_SQL}) group by 1")
    assert len(rows) == len(got)
    for datasource, lags in rows:
        n = len(lags)
        assert got[datasource].n == n
        for q, value in [(0.5, got[datasource].p50), (0.9, got[datasource].p90), (0.99, got[datasource].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lags) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_anomaly_bound_is_decided_exactly(spark):
    # Weeks [17, 0 x 16, 19]: the last week scores exactly 3 (306^2 == 9 * 10404).
    cal = spark.createDataFrame(
        [(dt.date(2024, 1, 7) + dt.timedelta(days=7 * i), dt.date(2024, 1, 13) + dt.timedelta(days=7 * i), i + 1)
         for i in range(18)], "start_date date, end_date date, number_of_the_week int")
    first, last = dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 8) + dt.timedelta(days=7 * 17)
    rows = [("R", "s", 0.0, 0.0, 0.0, 0.0, first, "Dawn", 1)] * 17
    rows += [("R", "s", 0.0, 0.0, 0.0, 0.0, last, "Dawn", 1)] * 19
    trips = bronze(spark, rows)
    assert analytics.anomalous_weeks_by_region(trips, cal, z=3.0).count() == 0
    flagged = analytics.anomalous_weeks_by_region(trips, cal, z=2.99).collect()
    assert [(r.number_of_the_week, r.trips) for r in flagged] == [(18, 19)]
