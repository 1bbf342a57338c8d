"""Spark plans against the plain-SQL statement of the same results, on the landed test tables."""

import os

import duckdb
import pytest

from footfall.plans import reports, reports_sql
from footfall.plans.star import DerivedStar
from tests.conftest import rows

TABLES = ["sensor_records", "weather_responses", "poll_log", "device_register", "weather_codes"]

CASES = {
    "staging_rejects": (lambda s: s.staging_rejects.select("poll_id", "pos", "reject_reason"),
                        reports_sql.STAGING_REJECTS_SQL),
    "fact_rejects": (lambda s: s.fact_rejects.select("poll_id", "pos", "reject_reason"), reports_sql.FACT_REJECTS_SQL),
    "facts": (lambda s: s.facts, reports_sql.LOADED_FACTS_SQL),
    "d_weather": (lambda s: s.d_weather, reports_sql.WEATHER_DIMENSION_SQL),
    "history": (lambda s: s.history, reports_sql.HISTORY_SQL),
    "count_history": (reports.count_history, reports_sql.COUNT_HISTORY_SQL),
    "count_facts": (reports.count_facts, reports_sql.COUNT_FACTS_SQL),
    "preview_facts": (reports.preview_facts, reports_sql.PREVIEW_FACTS_SQL),
    "preview_history": (reports.preview_history, reports_sql.PREVIEW_HISTORY_SQL),
    "distinct_history_readings": (reports.distinct_history_readings, reports_sql.DISTINCT_HISTORY_READINGS_SQL),
    "temperature_frequency": (reports.temperature_frequency, reports_sql.TEMPERATURE_FREQUENCY_SQL),
    "count_facts_on_date": (reports.count_facts_on_date, reports_sql.COUNT_FACTS_ON_DATE_SQL),
    "readings_with_temperature": (reports.readings_with_temperature, reports_sql.READINGS_WITH_TEMPERATURE_SQL),
    "device_temperature_timeline": (reports.device_temperature_timeline, reports_sql.DEVICE_TEMPERATURE_TIMELINE_SQL),
    "readings_per_device": (reports.readings_per_device, reports_sql.READINGS_PER_DEVICE_SQL),
    "visitors_per_device": (reports.visitors_per_device, reports_sql.VISITORS_PER_DEVICE_SQL),
    "visitors_below_temperature": (reports.visitors_below_temperature, reports_sql.VISITORS_BELOW_TEMPERATURE_SQL),
    "readings_below_temperature": (reports.readings_below_temperature, reports_sql.READINGS_BELOW_TEMPERATURE_SQL),
    "visitors_on_weekday": (reports.visitors_on_weekday, reports_sql.VISITORS_ON_WEEKDAY_SQL),
    "visitors_in_time_range": (reports.visitors_in_time_range, reports_sql.VISITORS_IN_TIME_RANGE_SQL),
    "daily_visitors_by_device": (reports.daily_visitors_by_device, reports_sql.DAILY_VISITORS_BY_DEVICE_SQL),
    "hourly_visitors_by_device": (reports.hourly_visitors_by_device, reports_sql.HOURLY_VISITORS_BY_DEVICE_SQL),
    "monthly_visitors_by_device": (reports.monthly_visitors_by_device, reports_sql.MONTHLY_VISITORS_BY_DEVICE_SQL),
    "weekend_weekday_visitors": (reports.weekend_weekday_visitors, reports_sql.WEEKEND_WEEKDAY_VISITORS_SQL),
    "direction_balance_by_device": (reports.direction_balance_by_device, reports_sql.DIRECTION_BALANCE_BY_DEVICE_SQL),
    "device_daily_coverage": (reports.device_daily_coverage, reports_sql.DEVICE_DAILY_COVERAGE_SQL),
    "silent_devices": (reports.silent_devices, reports_sql.SILENT_DEVICES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return DerivedStar.read(spark, folder), con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(landed, name):
    star, con = landed
    plan, sql = CASES[name]
    expected = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
    assert rows(plan(star)) == expected


def test_ordered_report_keeps_its_order(landed):
    star, con = landed
    got = [tuple(r) for r in reports.temperature_frequency(star).collect()]
    assert got == [tuple(r) for r in con.execute(reports_sql.TEMPERATURE_FREQUENCY_SQL).fetchall()]
