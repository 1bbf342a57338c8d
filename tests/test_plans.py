"""Physical plans of the reports on a stored warehouse: pruning, pushdown, broadcasts, no Python."""

import contextlib
import io
import re

import pytest

from footfall.operators import readings, star as star_operators
from footfall.plans import models, reports
from footfall.plans.star import DerivedStar, StoredStar
from footfall.plans.warehouse import Warehouse, batches_in_arrival_order
from footfall.sources.landing import Landing
from tests import golden


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("wh"))
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, path)
    wh.init(landing.device_register)
    wh.load(landing)
    return StoredStar(wh)


def test_day_report_prunes_fact_partitions(stored):
    plan = _plan(reports.visitors_per_device(stored, 20231017))
    assert "PartitionFilters: [isnotnull(date_dim_id" in plan and "(date_dim_id" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(stored):
    plan = _plan(reports.visitors_in_time_range(stored, 1000, 1200))
    fact_scan = [line for line in plan.splitlines() if "fact_footfall" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<device_dim_id:int,time_dim_id:int,counter:int>" in fact_scan
    assert "PushedFilters: [IsNotNull(time_dim_id), GreaterThanOrEqual(time_dim_id,1000)" in fact_scan


def test_fixed_dimensions_are_broadcast(stored):
    plan = _plan(reports.visitors_by_day_period(stored))
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan


def test_daily_reports_aggregate_partially(stored):
    plan = _plan(reports.daily_visitors_by_device(stored))
    assert plan.count("HashAggregate") >= 2


def test_day_report_on_landed_polls_keeps_no_readings(spark, scratch):
    golden.write_golden_landing(spark, scratch)
    star = DerivedStar.read(spark, scratch)
    report = reports.visitors_per_device(star, 20231017)
    assert {r.device_name: r.visitors for r in report.collect()} == golden.EXPECTED_VISITORS
    # Neither the checked feed nor the numbered weather members were computed.
    assert not {"checked", "d_weather", "staged"} & set(star.__dict__)
    plan = _plan(report)
    assert "ExistingRDD" not in plan and "weather_dim_id" not in plan
    # The records are not shuffled before the polls of the day are picked.
    records = plan[plan.rindex("Exchange hashpartitioning(poll_id", 0, plan.index("sensor_records.parquet")):]
    assert "BroadcastHashJoin" in records.split("sensor_records.parquet")[0]


def test_the_record_check_is_short_enough_to_be_compiled(spark, scratch):
    golden.write_golden_landing(spark, scratch)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            readings.outcome_columns(readings.check_readings(Landing.read(spark, scratch))).explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000


def test_batches_read_only_their_range_of_polls(spark, scratch):
    golden.write_golden_landing(spark, scratch)
    landing = Landing.read(spark, scratch)
    batches = batches_in_arrival_order(landing, 2)
    for batch in batches:
        scan = [line for line in _plan(batch.sensor_records).splitlines() if "FileScan" in line and "sensor_records" in line][0]
        assert "GreaterThanOrEqual(poll_id," in scan
    polls = {r.poll_id for r in landing.polls().select("poll_id").collect()}
    delivered = landing.sensor_records.where(landing.sensor_records.poll_id.isin(list(polls))).count()
    assert sum(batch.sensor_records.count() for batch in batches) == delivered


def test_numbering_the_history_keeps_polls_not_readings(stored, scratch):
    # The rows as staging holds them, in the order of a stored history.
    history = stored.history
    history.withColumn("landed_at", history.polled_at).write.parquet(f"{scratch}/staged")
    staged = stored.spark.read.parquet(f"{scratch}/staged")
    numbered = star_operators.new_history(staged, history.limit(0), 10)
    kept = [line for line in _plan(numbered).splitlines() if "ExistingRDD" in line]
    assert kept and not any("nodeid" in line for line in kept)
    order = [(r.id, r.poll_id, r.pos) for r in numbered.orderBy("id").collect()]
    expected = staged.orderBy("landed_at", "poll_id", "pos").collect()
    assert order == [(11 + i, r.poll_id, r.pos) for i, r in enumerate(expected)]


def test_numbering_the_history_deals_readings_by_ranges_of_polls(stored):
    history = stored.history
    plan = _plan(star_operators.new_history(history.withColumn("landed_at", history.polled_at), history.limit(0), 0))
    assert "rangepartitioning(poll_id" in plan


def test_clustering_computes_the_profiles_once(stored):
    assert "FileScan" not in _plan(models.device_profile_clustering(stored, k=2))
