"""Streams that meet old polls in later runs, and reports on places with few readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall import jobs, schemas
from footfall.functions.numbers import integer_value, number_value
from footfall.operators.dimensions import build_date_dimension
from footfall.plans.models import FORECAST_FEATURES, _train_forecast, visitor_forecast, weather_effect_regression
from footfall.streaming.lag_alerts import read_lag_alerts, start_lag_alerts
from footfall.streaming.poll_health import read_poll_health, start_poll_health


def _land(spark, folder, name, polls):
    """Made-up polls (id, collector, day of October, hours until landing), as Spark writes a table."""
    made = lambda day: dt.datetime(2023, 10, day, 8, 5)
    rows = [(i, c, made(day), made(day) + dt.timedelta(hours=h), 200, 500) for i, c, day, h in polls]
    spark.createDataFrame(rows, schemas.POLL_LOG).write.parquet(f"{folder}/{name}")


@pytest.mark.parametrize("start, read", [(start_poll_health, read_poll_health), (start_lag_alerts, read_lag_alerts)])
def test_polls_of_any_age_count(spark, scratch, start, read):
    run = lambda: start(spark, scratch, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}).awaitTermination()
    _land(spark, scratch, "poll_log-1.parquet", [(10, "c1", 20, 0), (11, "c1", 20, 2)])
    run()
    _land(spark, scratch, "poll_log-2.parquet", [(1, "c2", 10, 3), (2, "c2", 10, 1), (11, "c1", 20, 2)])
    run()
    found = read(spark, f"{scratch}/out").collect()
    if read is read_lag_alerts:
        assert sorted((r.poll_id, r.delay_seconds) for r in found) == [(1, 10800.0), (11, 7200.0)]
    else:
        assert sorted((r.collector, r.window_start.day, r.n_polls, r.n_sensor_failed, r.n_weather_failed) for r in found) == [
            ("c1", 20, 2, 0, 2), ("c2", 10, 2, 0, 2)]


def test_numbers_end_with_the_text(spark):
    row = spark.createDataFrame([("7\n",)], "t string").select(number_value(F.col("t")), integer_value(F.col("t"))).head()
    assert tuple(row) == (None, None)


class _Star:
    """A star of a few made-up facts: one place stopped reporting months before the other, at a constant temperature."""

    def __init__(self, spark):
        facts = [(1, 20240600 + day, minute, 1, 5 + day) for day in range(1, 11) for minute in (800, 900, 1000)[: 1 + day % 3]]
        facts += [(2, 20231001 + day, 1200, 1, 3) for day in range(3)]
        self.facts = spark.createDataFrame(facts, "device_dim_id int, date_dim_id int, time_dim_id int, weather_dim_id int, counter int")
        self.d_device = spark.createDataFrame([(1, "A"), (2, "B")], "device_dim_id int, device_name string")
        self.d_weather = spark.createDataFrame([(1, 2.9, 1.0, 3)], "weather_dim_id int, temperature double, wind_speed double, weather_code int")
        self.d_date = build_date_dimension(spark)


def test_every_place_is_forecast_and_equal_temperatures_have_no_slope(spark):
    star = _Star(spark)
    forecast = visitor_forecast(star, horizon_days=2)
    assert {tuple(r) for r in forecast.groupBy("device_name").count().collect()} == {("A", 48), ("B", 48)}
    assert forecast.where("predicted_visitors is null").count() == 0
    assert {tuple(r) for r in weather_effect_regression(star).collect()} == {("A", 10, None, None), ("B", 3, None, None)}


def test_forecast_rows_do_not_widen_with_the_number_of_places(spark):
    # Made-up hours of 40 places, each with its own level.
    rows = spark.createDataFrame(
        [(f"place {n}", 20240601 + d, 9, float(n), 6, 6, 1, 20.0, 1.0, 3) for n in range(40) for d in range(3)],
        "device_name string, date_dim_id int, hour int, visitors double, day_of_week int, month_actual int, weekend_indr int, "
        "temperature double, wind_speed double, weather_code int")
    model = _train_forecast(rows, seed=7)
    assert model.stages[-1].numFeatures == 1 + len(FORECAST_FEATURES)
    assert all(abs(r.prediction - r.visitors) < 2 for r in model.transform(rows).collect())


def test_stored_warehouse_gives_the_same_reports(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    jobs.load_warehouse(spark, folder, f"{scratch}/wh")
    for report in (jobs.correction_conflicts, jobs.weekly_visitors_by_device, jobs.count_history, jobs.unknown_node_report):
        derived, stored = report(spark, folder), report(spark, folder, f"{scratch}/wh")
        assert derived.exceptAll(stored).count() == stored.exceptAll(derived).count() == 0
