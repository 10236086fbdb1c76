"""Every job with a cross-check statement gives the same rows as the statement.

Runs on the two smaller scales and on the deliberately dirty copy of the tables
(nulls, repeated rows and keys, overlapping calendar rows).
"""

import pytest

from tests.helpers import assert_same_rows, data_dir
from tripgrid.plans import ingestion, insights, landed_lines, stored_reports, upkeep


def _pairs(module, skip=()):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = name[:-4].lower()
            if hasattr(module, job) and job not in skip:
                yield module, job


CASES = [
    *_pairs(stored_reports), *_pairs(landed_lines), *_pairs(insights), *_pairs(upkeep),
    (ingestion, "ingest_upload"), (ingestion, "write_bronze_snapshot"),
    (ingestion, "rebuild_silver"), (ingestion, "append_silver"),
]

JOBS = {
    "ingest_upload": ingestion.ingest_landed_uploads,
    "write_bronze_snapshot": ingestion.write_landed_snapshots,
    "rebuild_silver": ingestion.rebuild_silver_job,
    "append_silver": ingestion.append_silver_job,
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_statement(spark, folder_name, module, job):
    folder = data_dir(folder_name)
    run = JOBS.get(job) or getattr(module, job)
    assert_same_rows(run(spark, folder), folder, getattr(module, job.upper() + "_SQL"))
