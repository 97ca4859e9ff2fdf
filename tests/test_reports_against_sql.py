"""Every report that has a SQL statement of its result equals that SQL run in DuckDB.

The SQL states each report in its plain logical shape (full joins of daily
aggregates, rank windows, a dense day grid), so it checks the Spark plans'
shortcuts independently.
"""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_over, rows_of_duck, rows_of_spark
from correspond.plans import ingest, jobs, report_sql, table_jobs, table_sql

REPORTS = sorted(n for n in dir(jobs) if hasattr(report_sql, n.upper() + "_SQL"))
# The dense-grid reports are large; check them on the smallest tables.
GRID = {"mailbox_calendar", "dense_daily_grid", "trailing_series", "daily_rank_series",
        "historical_peaks", "correspondent_stats", "owed_mail_detail", "owed_mail", "rank_drop",
        "lost_touch", "top_ranked_series", "series_by_correspondent"}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name):
    folder = data_dir("sf0.001" if name in GRID else "sf0.01")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duck(duck_over(folder), getattr(report_sql, name.upper() + "_SQL"))
    assert df.columns == cols
    assert rows_of_spark(df) == expected


@pytest.mark.parametrize("name", ["top_correspondents", "daily_exchanged", "best_names",
                                  "inbound_messages", "outbound_edges", "historical_peaks",
                                  "correspondent_stats", "correspondent_weekly", "lost_touch",
                                  "response_times", "awaited_mail", "adjacent_correspondents",
                                  "correspondent_merges", "contact_periods", "directory_changes"])
def test_odd_tables(spark, name):
    """The copy with NULLs, repeated rows and repeated keys gives the same answers."""
    folder = data_dir("sf0.001").replace("sf0.001", "odd")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duck(duck_over(folder), getattr(report_sql, name.upper() + "_SQL"))
    assert df.columns == cols
    assert rows_of_spark(df) == expected


def _table_sql(name):
    key = name.upper() + "_SQL"
    return getattr(table_sql, key, None) or getattr(report_sql, key, None)


TABLE_JOBS = sorted(n for n in dir(table_jobs)
                    if callable(getattr(table_jobs, n)) and _table_sql(n) is not None)
HEADER_JOBS = ["envelope_parse"]


@pytest.mark.parametrize("name", TABLE_JOBS + HEADER_JOBS)
def test_table_job_matches_sql(spark, name):
    folder = data_dir("sf0.01")
    module = ingest if name in HEADER_JOBS else table_jobs
    df = getattr(module, name)(spark, folder)
    cols, expected = rows_of_duck(duck_over(folder), _table_sql(name))
    assert df.columns == cols
    assert rows_of_spark(df) == expected
