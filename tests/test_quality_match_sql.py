"""Data-quality checks against their own SQL in DuckDB."""

from __future__ import annotations

import pytest

from roadstar.plans import quality as q
from tests.compare import assert_same_rows, duck

CASES = [
    (q.validate_counts, q.VALIDATE_COUNTS_SQL),
    (q.duplicate_count_rows, q.DUPLICATE_COUNT_ROWS_SQL),
    (q.orphan_count_authorities, q.ORPHAN_COUNT_AUTHORITIES_SQL),
    (q.road_category_type_conflicts, q.ROAD_CATEGORY_TYPE_CONFLICTS_SQL),
    (q.unplaced_authorities, q.UNPLACED_AUTHORITIES_SQL),
    (q.count_total_reconciliation, q.COUNT_TOTAL_RECONCILIATION_SQL),
    (q.late_count_rows, q.LATE_COUNT_ROWS_SQL),
    (q.facts_reconciliation, q.FACTS_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    location = request.getfixturevalue(folder)
    assert_same_rows(job(spark, location), duck(location), sql)


def test_validation_partitions_the_rows(spark, sf001, scratch):
    import os

    out = os.path.join(scratch, "validate-partition")
    report = q.validate_counts(spark, sf001, output=out)
    staged = spark.read.parquet(f"{out}/staging")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{sf001}/traffic_counts.parquet").count()
    assert staged.count() + quarantined.count() == total
    assert report.count() > 0
