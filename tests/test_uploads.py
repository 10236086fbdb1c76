"""Upload audits: copy detection is exact, whatever the fingerprints say.

Lines are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tripgrid.operators import uploads as audits
from tripgrid.schemas import RAW_FIELDS


def lines(spark, rows):
    return spark.createDataFrame(
        rows, "upload_id bigint, line_no int, region string, origin_coord string, destination_coord string, "
              "datetime string, datasource string")


def uploads(spark, ids):
    return spark.createDataFrame([(u, dt.datetime(2024, 1, u)) for u in ids], "upload_id bigint, uploaded_at timestamp")


ROWS = [(1, "A", "POINT (1 2)", None, "01/01/2024 10:00", "x"), (2, "B", "POINT (1 2)", "POINT (3 4)", "bad", None)]


def test_copies_are_found_and_point_at_the_first_upload(spark):
    data = [(u, *r) for u in (1, 2, 3) for r in ROWS] + [(4, *ROWS[0]), (4, 2, "B", "POINT (1 2)", "POINT (3 4)", "bad", "y")]
    got = {(r.upload_id, r.original_upload_id) for r in audits.duplicate_uploads(lines(spark, data), uploads(spark, [1, 2, 3, 4])).collect()}
    assert got == {(2, 1), (3, 1)}


def test_verification_rejects_a_candidate_that_only_shares_a_fingerprint(spark):
    data = [(u, *r) for u in (1, 2) for r in ROWS] + [(3, *ROWS[0]), (3, 2, None, "POINT (1 2)", "POINT (3 4)", "bad", None)]
    # A made-up collision: upload 3 claimed as a copy of upload 1.
    candidates = spark.createDataFrame([(2, 1), (3, 1)], "upload_id bigint, original_upload_id bigint")
    content = {"line_no": F.col("line_no"), **{c: F.col(c) for c in RAW_FIELDS}}
    got = {(r.upload_id, r.original_upload_id) for r in audits.verified_copies(lines(spark, data), candidates, content).collect()}
    assert got == {(2, 1)}


def test_line_order_matters_for_landed_copies(spark):
    swapped = [(2, 1, *ROWS[1][1:]), (2, 2, *ROWS[0][1:])]
    data = [(1, *r) for r in ROWS] + swapped
    assert audits.duplicate_uploads(lines(spark, data), uploads(spark, [1, 2])).count() == 0


def test_upload_without_arrival_time_is_never_the_original(spark):
    data = [(u, *r) for u in (1, 2) for r in ROWS]
    arrivals = spark.createDataFrame([(2, dt.datetime(2024, 1, 2))], "upload_id bigint, uploaded_at timestamp")
    got = [(r.upload_id, r.original_upload_id) for r in audits.duplicate_uploads(lines(spark, data), arrivals).collect()]
    assert got == [(1, 2)]
