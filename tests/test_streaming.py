"""The ingest stream and the poll-health stream against batch results, including a restart."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.plans.warehouse import Warehouse
from footfall.sources.landing import id_runs
from footfall.streaming.poll_health import read_poll_health, start_poll_health
from tests import golden
from tests.conftest import rows


def _write_file(spark, df, path, mtime):
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, path, coerce_timestamps="us")
    os.utime(path, (mtime, mtime))


def _land(spark, folder, poll_groups, start=0):
    """Write the golden tables into `folder`, the poll log as one file per group of poll ids."""
    landing = golden.golden_landing(spark)
    os.makedirs(folder, exist_ok=True)
    for name in ("sensor_records", "weather_responses", "device_register", "weather_codes"):
        if not os.path.exists(f"{folder}/{name}.parquet"):
            getattr(landing, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    for i, ids in enumerate(poll_groups, start=start):
        group = landing.poll_log.filter(F.col("poll_id").isin(ids))
        _write_file(spark, group, f"{folder}/poll_log-{i:03d}.parquet", 1_700_000_000 + i * 10)


# Landing order of the golden polls, grouped as collectors might drop them.
GROUPS = [[101, 102], [103], [104, 100], [105], [106, 107, 108]]


def _facts(df):
    return rows(df.select(*schemas.FACT.fieldNames()))


def test_poll_health_stream(spark, scratch):
    landing_dir = f"{scratch}/landing"
    _land(spark, landing_dir, GROUPS + [[106]])
    start_poll_health(spark, landing_dir, f"{scratch}/health", f"{scratch}/ckpt",
                      trigger={"availableNow": True}).awaitTermination()
    got = rows(read_poll_health(spark, f"{scratch}/health"))
    expected = {}
    seen = set()
    for poll_id, collector, polled_at, _, sensor, weather in golden.POLLS:
        if poll_id in seen:
            continue
        seen.add(poll_id)
        key = (collector, polled_at.replace(minute=0, second=0))
        n, s, w = expected.get(key, (0, 0, 0))
        expected[key] = (n + 1, s + (sensor != 200), w + (weather != 200))
    assert got == sorted([k + v for k, v in expected.items()], key=repr)


def test_poll_line_stream_equals_batch(spark, scratch):
    from footfall.streaming.payload_ingest import start_payload_ingest
    from footfall.plans.warehouse import Warehouse

    landing = golden.golden_landing(spark)
    records = landing.records().toPandas()
    weather = landing.weather().toPandas().set_index("poll_id")
    folder = f"{scratch}/lines"
    os.makedirs(folder)
    polls = sorted(golden.POLLS, key=lambda p: (p[3], p[0]))
    for i, (poll_id, collector, polled_at, landed_at, sensor, weather_status) in enumerate(polls):
        data = records[records.poll_id == poll_id].sort_values("pos")
        line = {
            "poll_id": poll_id, "polled_at": polled_at.isoformat(), "landed_at": landed_at.isoformat(),
            "collector": collector, "sensor_status": sensor, "weather_status": weather_status,
            "sensors": {"data": [
                {k: v for k, v in r.items() if k not in ("poll_id", "pos") and v is not None}
                for r in data.to_dict("records")
            ]},
        }
        if poll_id in weather.index:
            w = weather.loc[poll_id]
            line["weather"] = {"current_weather": {k: w[k] for k in weather.columns if w[k] is not None}}
        path = f"{folder}/poll-{i:03d}.json"
        with open(path, "w", encoding="utf-8") as f:
            f.write(json.dumps(line, ensure_ascii=False) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    start_payload_ingest(spark, folder, landing.device_register, landing.weather_codes, f"{scratch}/wh",
                         f"{scratch}/ckpt", trigger={"availableNow": True}, max_files_per_trigger=3).awaitTermination()
    wh = Warehouse(spark, f"{scratch}/wh")
    assert _facts(wh.facts()) == sorted(golden.EXPECTED_FACTS, key=repr)
    assert [(r.poll_id, r.pos) for r in wh.history().orderBy("id").collect()] == golden.EXPECTED_HISTORY_ORDER
    assert rows(wh.rejects("staging_rejects")) == sorted(golden.EXPECTED_STAGING_REJECTS, key=repr)


def _assert_golden(wh):
    """All tables, ids included, as one load of everything leaves them."""
    assert _facts(wh.facts()) == sorted(golden.EXPECTED_FACTS, key=repr)
    assert rows(wh.read("d_weather")) == sorted(golden.EXPECTED_WEATHER, key=repr)
    assert [(r.poll_id, r.pos) for r in wh.history().orderBy("id").collect()] == golden.EXPECTED_HISTORY_ORDER
    assert rows(wh.rejects("staging_rejects")) == sorted(golden.EXPECTED_STAGING_REJECTS, key=repr)
    assert rows(wh.rejects("fact_rejects")) == sorted(golden.EXPECTED_FACT_REJECTS, key=repr)


DAY = dt.timedelta(days=1)


def test_a_late_poll_does_not_widen_the_lookup(spark):
    at = lambda day: dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
    polls = spark.createDataFrame([(day * 100 + k, at(day)) for day in (0, 300, 301) for k in range(5)], "poll_id long, polled_at timestamp_ntz")
    every = spark.range(40_000).withColumnRenamed("id", "poll_id")
    assert every.where(id_runs(polls)).count() == 15
    assert every.where(id_runs(polls, at_most=2)).count() == 5 + 105
    assert every.where(id_runs(polls.where("false"))).count() == 0


def test_undated_line_that_lands_twice_is_one_poll(spark):
    from footfall.streaming.payload_ingest import POLL_LINE, landing_of_lines

    # Made-up lines: one poll in two files.
    line = (7, "2023-10-17T10:01:00", None, None, None, "c1", 200, 200)
    lines = spark.createDataFrame([line, line], POLL_LINE).withColumn(
        "_file_time", F.timestamp_seconds(1_700_000_000 + F.monotonically_increasing_id()))
    assert landing_of_lines(lines, None, None).polls().count() == 1
