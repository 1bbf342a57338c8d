"""Runnable jobs: each takes a Spark session and the folder of landed tables.

`source_dir` holds the landed tables as `<name>.parquet`: sensor_records,
weather_responses, poll_log, device_register and weather_codes. Jobs that
build the warehouse write it to `warehouse_dir`, or, when none is given, to a
new folder below the session's shared checkpoint folder. Report jobs run on
the star that loading every landed poll produces; pass `warehouse_dir` of a
loaded warehouse to run them on the stored tables instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import readings as _readings
from footfall.operators import star as _star
from footfall.operators.audit import audit_star_constraints as _audit
from footfall.operators.dimensions import (
    build_device_dimension as _device_dim,
)
from footfall.plans import approx as _approx
from footfall.plans import models as _models
from footfall.plans import quality as _quality
from footfall.plans import reports as _reports
from footfall.plans import waiting as _waiting
from footfall.plans.star import DerivedStar, StoredStar
from footfall.plans.warehouse import STEPS, StopAfter, Warehouse, batches_in_arrival_order
from footfall.session import new_work_dir
from footfall.sources.landing import Landing, read_table


def _star_for(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None):
    if warehouse_dir is not None:
        return StoredStar(Warehouse(spark, warehouse_dir))
    return DerivedStar.read(spark, source_dir)


def _warehouse(spark: SparkSession, warehouse_dir: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_work_dir(spark, purpose))


# ---- the load ------------------------------------------------------------------


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                   n_batches: int = 1) -> Warehouse:
    """Create a warehouse and load every landed poll, in `n_batches` batches of arrival order."""
    landing = Landing.read(spark, source_dir)
    wh = _warehouse(spark, warehouse_dir, "warehouse")
    wh.init(landing.device_register)
    if n_batches <= 1:
        wh.load(landing)
    else:
        for batch in batches_in_arrival_order(landing, n_batches):
            wh.load(batch)
    return wh


def batch_load_polls(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                     n_batches: int = 1) -> DataFrame:
    """Backfill the whole warehouse from all landed polls; returns the fact table."""
    return load_warehouse(spark, source_dir, warehouse_dir, n_batches).facts()


def init_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create an empty warehouse (filled date, time and device dimensions); returns table counts."""
    register = read_table(spark, source_dir, "device_register")
    return _warehouse(spark, warehouse_dir, "warehouse").init(register)


def _new_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> Warehouse:
    wh = _warehouse(spark, warehouse_dir, "warehouse")
    wh.init(read_table(spark, source_dir, "device_register"))
    return wh


def build_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension, 2023-01-01 to 2024-12-31."""
    return _new_warehouse(spark, source_dir).read("d_date")


def build_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time-of-day dimension, one row per minute."""
    return _new_warehouse(spark, source_dir).read("d_time")


def build_device_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The device register as the device dimension; fails on a repeated node id."""
    return _device_dim(read_table(spark, source_dir, "device_register"))


def enrich_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered record tagged with its poll's weather and weather description."""
    enriched = _readings.enrich_readings(Landing.read(spark, source_dir))
    return enriched.select(*_readings.ENRICHED_COLUMNS)


def _staged_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> Warehouse:
    landing = Landing.read(spark, source_dir)
    wh = _warehouse(spark, warehouse_dir, "warehouse")
    wh.init(landing.device_register)
    wh.stage(landing)
    return wh


def staging_rejects(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage every landed poll and return the records that could not be staged, with the reason."""
    return _staged_warehouse(spark, source_dir, warehouse_dir).rejects("staging_rejects")


def load_staging(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage every landed poll and return the staged readings."""
    wh = _staged_warehouse(spark, source_dir, warehouse_dir)
    return wh.read("staged_readings").select(*schemas.STAGING_COLUMNS)


def _stopped_after(spark, source_dir, warehouse_dir, step) -> Warehouse:
    landing = Landing.read(spark, source_dir)
    wh = _warehouse(spark, warehouse_dir, "warehouse")
    wh.init(landing.device_register)
    try:
        wh.load(landing, stop_after=step)
    except StopAfter:
        pass
    return wh


def merge_weather_dimension(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed poll up to the weather members; returns the weather dimension."""
    return _stopped_after(spark, source_dir, warehouse_dir, "weather_members").read("d_weather")


def build_fact_stage(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed poll up to the fact stage; returns it."""
    wh = _stopped_after(spark, source_dir, warehouse_dir, "fact_stage")
    return wh.read("fact_footfall_stage").select(*schemas.FACT_STAGE_COLUMNS)


def fact_rejects(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed poll; returns the staged readings that could not become facts."""
    return _stopped_after(spark, source_dir, warehouse_dir, "fact_rejects").rejects("fact_rejects")


def merge_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed poll up to the fact merge; returns the fact table."""
    return _stopped_after(spark, source_dir, warehouse_dir, "facts").facts()


def append_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed poll up to the history; returns the history."""
    return _stopped_after(spark, source_dir, warehouse_dir, "history").history()


def refresh_star(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stage every landed poll, then refresh the star; returns table counts."""
    return _staged_warehouse(spark, source_dir, warehouse_dir).refresh()


def resume_after_failure(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                         stop_after: str = "facts") -> DataFrame:
    """Run a load that stops after `stop_after`, run it again to completion; returns the fact table.

    The second run finds what the first one wrote and completes only the
    missing steps, so the result equals one uninterrupted load.
    """
    if stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    wh = _stopped_after(spark, source_dir, warehouse_dir, stop_after)
    wh.load(Landing.read(spark, source_dir))
    return wh.facts()


def rebuild_facts_from_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse, then rebuild the fact table from the history alone and replace it."""
    wh = load_warehouse(spark, source_dir, warehouse_dir)
    rebuilt = _star.facts_from_history(wh.history(), wh.read("d_device"), wh.read("d_weather"), wh.calendar)
    return wh.replace_facts(rebuilt)


def audit_star_constraints(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse and count violations of every key and required-value rule."""
    wh = load_warehouse(spark, source_dir, warehouse_dir)
    names = ["d_date", "d_time", "d_device", "d_weather", "fact_footfall"]
    return _audit({n: wh.read(n) for n in names})


def recover_missing_weather(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse, then the readings whose poll had no weather, with the closest poll's; returns the facts this adds."""
    wh = load_warehouse(spark, source_dir, warehouse_dir)
    return _waiting.recover_missing_weather(wh, Landing.read(spark, source_dir))


def load_legacy_archive(spark: SparkSession, archive_dir: str, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load one CSV file per poll into a new warehouse, with the register and weather codes of `source_dir`; returns the fact table."""
    from footfall.sources.legacy_archive import read_legacy_archive

    wh = _new_warehouse(spark, source_dir, warehouse_dir)
    wh.load(read_legacy_archive(spark, archive_dir, *(read_table(spark, source_dir, n) for n in ("device_register", "weather_codes"))))
    return wh.facts()


# ---- reports on the loaded star -------------------------------------------------------


def _report(fn, **fixed):
    def job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, **params) -> DataFrame:
        return fn(_star_for(spark, source_dir, warehouse_dir), **{**fixed, **params})

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _setup_report(fn):
    """A report on what setting up a warehouse leaves, before any load."""
    def job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
        return fn(StoredStar(Warehouse(spark, warehouse_dir) if warehouse_dir else _new_warehouse(spark, source_dir)))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


count_history = _report(_reports.count_history)
list_weather = _report(_reports.list_weather)
count_facts = _report(_reports.count_facts)
preview_facts = _report(_reports.preview_facts)
list_devices = _report(_reports.list_devices)
distinct_day_periods = _setup_report(_reports.distinct_day_periods)
distinct_dates = _setup_report(_reports.distinct_dates)
preview_history = _report(_reports.preview_history)
distinct_history_readings = _report(_reports.distinct_history_readings)
list_times = _setup_report(_reports.list_times)
temperature_frequency = _report(_reports.temperature_frequency)
count_facts_on_date = _report(_reports.count_facts_on_date)
readings_with_temperature = _report(_reports.readings_with_temperature)
device_temperature_timeline = _report(_reports.device_temperature_timeline)
readings_per_device = _report(_reports.readings_per_device)
visitors_per_device = _report(_reports.visitors_per_device)
visitors_below_temperature = _report(_reports.visitors_below_temperature)
readings_below_temperature = _report(_reports.readings_below_temperature)
visitors_on_weekday = _report(_reports.visitors_on_weekday)
visitors_in_time_range = _report(_reports.visitors_in_time_range)
daily_visitors_by_device = _report(_reports.daily_visitors_by_device)
hourly_visitors_by_device = _report(_reports.hourly_visitors_by_device)
visitors_by_day_period = _report(_reports.visitors_by_day_period)
visitors_by_weekday = _report(_reports.visitors_by_weekday)
visitors_by_temperature = _report(_reports.visitors_by_temperature)
visitors_by_weather_condition = _report(_reports.visitors_by_weather_condition)
weekend_weekday_visitors = _report(_reports.weekend_weekday_visitors)
weekly_visitors_by_device = _report(_reports.weekly_visitors_by_device)
monthly_visitors_by_device = _report(_reports.monthly_visitors_by_device)
top_devices_per_day = _report(_reports.top_devices_per_day)
rolling_7day_visitors = _report(_reports.rolling_7day_visitors)
visitor_share_by_device_day = _report(_reports.visitor_share_by_device_day)
direction_balance_by_device = _report(_reports.direction_balance_by_device)
device_daily_coverage = _report(_reports.device_daily_coverage)
silent_devices = _report(_reports.silent_devices)
device_last_seen = _report(_reports.device_last_seen)
peak_hour_by_device = _report(_reports.peak_hour_by_device)
hourly_visitor_profile = _report(_models.hourly_profiles)
temperature_visitor_correlation = _report(_models.temperature_visitor_correlation)
weather_effect_regression = _report(_models.weather_effect_regression)
device_profile_clustering = _report(_models.device_profile_clustering)
visitor_forecast = _report(_models.visitor_forecast)
unknown_node_report = _report(_quality.unknown_node_report)
payload_name_mismatch = _report(_quality.payload_name_mismatch)
reject_summary = _report(_quality.reject_summary)
late_reading_report = _report(_quality.late_reading_report)
correction_conflicts = _report(_quality.correction_conflicts)
counter_spike_flags = _report(_quality.counter_spike_flags)
frozen_counters = _report(_quality.frozen_counters)
event_impact_by_device = _report(_reports.event_impact_by_device)
calibrate_wifi_by_radar = _report(_quality.calibrate_wifi_by_radar)
approx_distinct_readings = _report(_approx.approx_distinct_readings)
approx_daily_active_devices = _report(_approx.approx_daily_active_devices)
approx_counter_quantiles = _report(_approx.approx_counter_quantiles)


def poll_health_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collector and day: polls, failed API calls, polls landed twice, landing delays."""
    return _quality.poll_health_by_day(read_table(spark, source_dir, "poll_log"))


def approx_landing_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate landing-delay percentiles per collector."""
    return _approx.approx_landing_delay_quantiles(read_table(spark, source_dir, "poll_log"))


def device_outages(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, min_hours: float = 24) -> DataFrame:
    """Long periods without a fact of a device, and whether polls were made meanwhile."""
    return _quality.device_outages(_star_for(spark, source_dir, warehouse_dir), Landing.read(spark, source_dir).polls(), min_hours)


def daily_total_revisions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """How far each day's visitor total still changed as late readings landed."""
    return _quality.daily_total_revisions(_star_for(spark, source_dir, warehouse_dir), Landing.read(spark, source_dir).polls())


def weather_code_transitions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Visitors per place in the hour after the weather code changes."""
    landing = Landing.read(spark, source_dir)
    return _quality.weather_code_transitions(_star_for(spark, source_dir, warehouse_dir), landing.polls(), landing.weather())


def daily_weather_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily temperature range and mean over the weather responses of all polls."""
    return _quality.daily_weather_summary(
        read_table(spark, source_dir, "weather_responses"), read_table(spark, source_dir, "poll_log")
    )


# ---- sources and sinks -----------------------------------------------------------


def scan_sensor_payloads(spark: SparkSession, payload_path: str) -> DataFrame:
    """Sensor records of the poll lines (JSON) landed under `payload_path`."""
    from footfall.sources.payloads import scan_sensor_payloads as scan

    return scan(spark, payload_path)


def scan_weather_payloads(spark: SparkSession, payload_path: str) -> DataFrame:
    """Weather objects of the poll lines (JSON) landed under `payload_path`."""
    from footfall.sources.payloads import scan_weather_payloads as scan

    return scan(spark, payload_path)


def archive_raw_csv(spark: SparkSession, source_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the sensor records of every landed poll as CSV by poll date; returns the archive read back."""
    from footfall.sources.archive import archive_raw_csv as write

    landing = Landing.read(spark, source_dir)
    path = archive_dir or new_work_dir(spark, "archive-raw")
    return write(spark, landing.records(), landing.polls(), path)


def archive_enriched_csv(spark: SparkSession, source_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the weather-tagged readings of every landed poll as CSV by poll date; returns them read back."""
    from footfall.sources.archive import archive_enriched_csv as write

    landing = Landing.read(spark, source_dir)
    path = archive_dir or new_work_dir(spark, "archive-enriched")
    return write(spark, _readings.enrich_readings(landing), landing.polls(), path)


def publish_flat_facts(spark: SparkSession, source_dir: str, flat_dir: str | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Publish every fact with its place, time, calendar and weather as one flat table; returns it read back."""
    from footfall.plans.flat_facts import publish_flat_facts as publish

    return publish(_star_for(spark, source_dir, warehouse_dir), flat_dir or new_work_dir(spark, "flat-facts"))


def export_facts_jdbc(spark: SparkSession, source_dir: str, url: str | None = None, table: str = "fact_footfall",
                      warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse, append its facts to a database table and read them back by quarter.

    Without `url`, the database is an in-memory Derby database embedded in this
    JVM, which only a single-process (local) session can share.
    """
    import uuid

    from footfall.sources.jdbc import copy_through_jdbc, embedded_derby_url

    facts = load_warehouse(spark, source_dir, warehouse_dir).facts()
    target = url or embedded_derby_url(f"footfall_{uuid.uuid4().hex[:8]}")
    back = copy_through_jdbc(facts, target, table, "date_dim_id")
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in schemas.FACT.fieldNames()])


# ---- streams ------------------------------------------------------------------------


def _stream_dirs(spark, warehouse_dir, checkpoint_location):
    return (warehouse_dir or new_work_dir(spark, "warehouse"),
            checkpoint_location or new_work_dir(spark, "stream-checkpoint"))


def stream_ingest_polls(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                        checkpoint_location: str | None = None, archive_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every landed poll through the ingest stream (until caught up); returns the fact table."""
    from footfall.streaming.ingest import run_ingest_until_caught_up

    wdir, ckpt = _stream_dirs(spark, warehouse_dir, checkpoint_location)
    archive = archive_dir or new_work_dir(spark, "archive")
    ingest = run_ingest_until_caught_up(spark, source_dir, wdir, ckpt, archive, max_files_per_trigger, patience=timedelta(0))
    return ingest.warehouse.facts()


def stream_daily_visitors(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                          checkpoint_location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily visitors per device name, kept current by the ingest stream; returns the view."""
    from footfall.streaming.ingest import run_ingest_until_caught_up

    wdir, ckpt = _stream_dirs(spark, warehouse_dir, checkpoint_location)
    return run_ingest_until_caught_up(spark, source_dir, wdir, ckpt, None, max_files_per_trigger, patience=timedelta(0)).daily_visitors()


def stream_reject_counts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                         checkpoint_location: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rejected records per reason, kept current by the ingest stream; returns the view."""
    from footfall.streaming.ingest import run_ingest_until_caught_up

    wdir, ckpt = _stream_dirs(spark, warehouse_dir, checkpoint_location)
    return run_ingest_until_caught_up(spark, source_dir, wdir, ckpt, None, max_files_per_trigger, patience=timedelta(0)).reject_counts()


def stream_poll_health(spark: SparkSession, source_dir: str, result_dir: str | None = None,
                       checkpoint_location: str | None = None) -> DataFrame:
    """Hourly poll counts and failures per collector from the poll-log stream (until caught up)."""
    from footfall.streaming.poll_health import read_poll_health, start_poll_health

    result = result_dir or new_work_dir(spark, "poll-health")
    ckpt = checkpoint_location or new_work_dir(spark, "poll-health-checkpoint")
    start_poll_health(spark, source_dir, result, ckpt, trigger={"availableNow": True}).awaitTermination()
    return read_poll_health(spark, result)


def collector_lag_alerts(spark: SparkSession, source_dir: str, alerts_dir: str | None = None,
                         checkpoint_location: str | None = None, threshold_seconds: float = 3600) -> DataFrame:
    """Polls that landed too long after they were made, from the poll-log stream (until caught up)."""
    from footfall.streaming.lag_alerts import read_lag_alerts, start_lag_alerts

    alerts = alerts_dir or new_work_dir(spark, "lag-alerts")
    ckpt = checkpoint_location or new_work_dir(spark, "lag-alerts-checkpoint")
    start_lag_alerts(spark, source_dir, alerts, ckpt, threshold_seconds, {"availableNow": True}).awaitTermination()
    return read_lag_alerts(spark, alerts)


def ordered_backfill_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts, history rows and weather members after each landing date of a backfill in landing order."""
    from footfall.plans.backfill import warehouse_growth_by_day

    return warehouse_growth_by_day(DerivedStar.read(spark, source_dir))
