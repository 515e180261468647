"""Published totals after every delivery equal a full recomputation."""

from __future__ import annotations

import datetime as dt

from roadstar.plans import report_totals
from roadstar.sources import catalog
from tests.compare import assert_same_rows, duck, rows_of_spark
from tests.rows import count_row, counts, ts


def test_changes_match_a_full_recomputation(spark, odd):
    assert_same_rows(report_totals.refresh_report_totals(spark, odd), duck(odd), report_totals.REFRESH_REPORT_TOTALS_SQL)


def test_corrections_replace_and_replays_change_nothing(spark):
    later = ts("2020-03-01T00:00:00")
    first = counts(spark, [count_row(), count_row(count_point_id=2, road_category="MB", two_wheeled_motor_vehicles=None)])
    second = counts(spark, [count_row(two_wheeled_motor_vehicles=5, received_at=later), count_row(count_point_id=2, received_at=later)])
    totals = report_totals.ReportTotals(spark, "corrected_totals").create_empty()
    totals.apply(first, 2019)
    totals.apply(second, 2020)
    want = {
        (2019, "MB", "added", None, None),
        (2019, "PA", "added", None, 2),
        # The second site turns out to lie on another road.
        (2020, "MB", "removed", None, None),
        (2020, "PA", "changed", 2, 7),
    }
    for _ in range(2):
        rows = totals.changes.view().where("report = 'motorcycles_by_road_year'")
        assert {tuple(r) for r in rows.select("batch_year", "label", "change", "old_total", "new_total").collect()} == want
        before = rows_of_spark(totals.changes.view())
        totals.apply(first, 2019)
        totals.apply(second, 2020)
        assert rows_of_spark(totals.changes.view()) == before
    assert totals.published().where("label = 'PA'").first()["total"] == 7


def test_a_merge_moves_its_rows_once(spark, monkeypatch):
    plans, append = [], catalog.append_table

    def noted(session, rows, database, table, **options):
        if table == "staged_counts_versions":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(session, rows, database, table, **options)

    monkeypatch.setattr(catalog, "append_table", noted)
    totals = report_totals.ReportTotals(spark, "moved_once_totals").create_empty()
    totals.apply(counts(spark, [count_row(), count_row(hour=9)]), 2019)
    merge = plans[0].partition("Union")[0]
    assert merge.count("Exchange") == 1 and "count_month" in merge.partition("Exchange")[2].partition("\n")[0]


def test_a_batch_reads_only_the_months_it_touches(spark):
    totals = report_totals.ReportTotals(spark, "pruned_totals").create_empty()
    totals.apply(counts(spark, [count_row(), count_row(count_date=ts("2019-02-01T00:00:00"))]), 2019)
    month = spark.createDataFrame([(dt.date(2019, 2, 1),)], "count_month date")
    parts = [f for f in totals.staged.read(month).inputFiles() if "part=" in f]
    assert parts and all("part=2019-02" in f for f in parts)
