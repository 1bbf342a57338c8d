"""Reports checked against a brute-force pandas computation over the same star (sf0.001)."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from footfall.plans import approx, reports
from footfall.plans.backfill import warehouse_growth_by_day
from footfall.plans.star import DerivedStar


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return DerivedStar.read(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def frames(star):
    facts = star.facts.toPandas()
    devices = star.d_device.toPandas()
    weather = star.d_weather.toPandas()
    dates = star.d_date.toPandas()
    times = star.d_time.toPandas()
    full = (facts.merge(devices[["device_dim_id", "device_name"]], on="device_dim_id")
            .merge(weather, on="weather_dim_id").merge(dates, on="date_dim_id").merge(times, on="time_dim_id"))
    return {"facts": facts, "devices": devices, "full": full, "history": star.history.toPandas()}


def _pdf(df):
    return df.toPandas()


def _same(got: pd.DataFrame, expected: pd.DataFrame, keys, approx_cols=()):
    got = got.sort_values(keys).reset_index(drop=True)
    expected = expected[list(got.columns)].sort_values(keys).reset_index(drop=True)
    assert len(got) == len(expected)
    for c in got.columns:
        if c in approx_cols:
            a, b = got[c].astype(float).to_numpy(), expected[c].astype(float).to_numpy()
            assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert got[c].tolist() == expected[c].tolist(), c


def test_daily_series(star, frames):
    full = frames["full"]
    exp = full.groupby(["device_name", "date_dim_id"]).agg(visitors=("counter", "sum"), n_readings=("counter", "size")).reset_index()
    _same(_pdf(reports.daily_visitors_by_device(star)), exp, ["device_name", "date_dim_id"])
    hourly = _pdf(reports.hourly_visitors_by_device(star))
    assert hourly.groupby(["device_name", "date_dim_id"]).visitors.sum().sort_index().tolist() == \
        exp.set_index(["device_name", "date_dim_id"]).visitors.sort_index().tolist()
    months = full.groupby(["device_name", "year_actual", "month_actual"]).agg(
        visitors=("counter", "sum"), n_readings=("counter", "size")).reset_index()
    _same(_pdf(reports.monthly_visitors_by_device(star)), months, ["device_name", "year_actual", "month_actual"])


def test_grouped_reports(star, frames):
    full = frames["full"]
    periods = full.groupby(["device_name", "day_time_name"]).agg(visitors=("counter", "sum"), n_readings=("counter", "size")).reset_index()
    _same(_pdf(reports.visitors_by_day_period(star)), periods, ["device_name", "day_time_name"])
    weekdays = full.groupby(["device_name", "day_name"]).agg(visitors=("counter", "sum"), n_days=("date_dim_id", "nunique")).reset_index()
    _same(_pdf(reports.visitors_by_weekday(star)), weekdays, ["device_name", "day_name"])
    temps = full.groupby(["device_name", "temperature"]).agg(visitors=("counter", "sum"), n_readings=("counter", "size")).reset_index()
    _same(_pdf(reports.visitors_by_temperature(star)), temps, ["device_name", "temperature"])
    conds = full.groupby(["device_name", "weather_code_desc"]).agg(visitors=("counter", "sum"), n_readings=("counter", "size")).reset_index()
    _same(_pdf(reports.visitors_by_weather_condition(star)), conds, ["device_name", "weather_code_desc"])
    weekend = full.groupby(["device_name", "weekend_indr"]).agg(visitors=("counter", "sum"), n_days=("date_dim_id", "nunique")).reset_index()
    _same(_pdf(reports.weekend_weekday_visitors(star)), weekend, ["device_name", "weekend_indr"])
    flows = full.groupby(["device_name", "date_dim_id"]).agg(ltr_total=("ltr", "sum"), rtl_total=("rtl", "sum")).reset_index()
    flows["net_flow"] = flows.ltr_total - flows.rtl_total
    _same(_pdf(reports.direction_balance_by_device(star)), flows, ["device_name", "date_dim_id"])
    cover = frames["facts"].groupby(["device_dim_id", "date_dim_id"]).size().rename("n_minutes").reset_index()
    cover["coverage"] = cover.n_minutes / 1440.0
    _same(_pdf(reports.device_daily_coverage(star)), cover, ["device_dim_id", "date_dim_id"], ["coverage"])


def test_rankings_windows_and_shares(star, frames):
    daily = frames["full"].groupby(["device_name", "date_dim_id"]).counter.sum().rename("visitors").reset_index()
    ordered = daily.sort_values(["date_dim_id", "visitors", "device_name"], ascending=[True, False, True],
                                key=lambda s: s.map(lambda v: v.encode()) if s.name == "device_name" else s)
    ordered["rank"] = ordered.groupby("date_dim_id").cumcount() + 1
    top = ordered[ordered["rank"] <= 3]
    _same(_pdf(reports.top_devices_per_day(star)), top, ["date_dim_id", "rank"])

    daily["day"] = pd.to_datetime(daily.date_dim_id.astype(str), format="%Y%m%d")
    rolled = []
    for _, r in daily.iterrows():
        window = daily[(daily.device_name == r.device_name) & (daily.day <= r.day)
                       & (daily.day > r.day - pd.Timedelta(days=7))]
        rolled.append(window.visitors.sum())
    daily["visitors_7d"] = rolled
    _same(_pdf(reports.rolling_7day_visitors(star)), daily, ["device_name", "date_dim_id"])

    totals = daily.groupby("date_dim_id").visitors.transform("sum")
    daily["share"] = np.where(totals != 0, daily.visitors / totals.replace(0, np.nan), np.nan)
    _same(_pdf(reports.visitor_share_by_device_day(star)), daily, ["device_name", "date_dim_id"], ["share"])


def test_device_status_reports(star, frames):
    facts, devices = frames["facts"], frames["devices"]
    silent = devices[~devices.device_dim_id.isin(facts.device_dim_id)][["device_dim_id", "device_node_id", "device_name"]]
    _same(_pdf(reports.silent_devices(star)), silent, ["device_dim_id"])
    got = _pdf(reports.device_last_seen(star)).set_index("device_dim_id")
    for _, d in devices.iterrows():
        mine = facts[facts.device_dim_id == d.device_dim_id]
        row = got.loc[d.device_dim_id]
        if mine.empty:
            assert pd.isna(row.last_date_dim_id) and row.n_active_days == 0
        else:
            last = mine.date_dim_id.max()
            assert row.last_date_dim_id == last
            assert row.last_time_dim_id == mine[mine.date_dim_id == last].time_dim_id.max()
            assert row.n_active_days == mine.date_dim_id.nunique()


def test_approximate_reports(spark, star, frames, data_dir):
    history, facts = frames["history"], frames["facts"]
    exact = len(history[["nodeid", "time"]].drop_duplicates())
    est = approx.approx_distinct_readings(star).head().estimate
    assert abs(est - exact) <= 0.05 * exact
    per_day = facts.groupby("date_dim_id").device_dim_id.nunique()
    got = _pdf(approx.approx_daily_active_devices(star)).set_index("date_dim_id").estimate
    assert set(got.index) == set(per_day.index)
    assert all(abs(got[d] - per_day[d]) <= 0.05 * per_day[d] for d in per_day.index)
    q = _pdf(approx.approx_counter_quantiles(star)).set_index("device_dim_id")
    for device, g in facts.groupby("device_dim_id"):
        values = sorted(g.counter)
        n = len(values)
        assert q.loc[device].n_readings == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            positions = [i + 1 for i, v in enumerate(values) if v == q.loc[device][col]]
            assert any(abs(pos - p * n) <= max(0.01 * n, 1) for pos in positions), (device, col)


def test_growth_by_day_ends_at_the_load(star):
    growth = warehouse_growth_by_day(star).orderBy("landed_date").collect()
    assert [r.n_facts for r in growth] == sorted(r.n_facts for r in growth)
    last = growth[-1]
    assert (last.n_facts, last.n_history, last.n_weather_members) == (
        star.facts.count(), star.history.count(), star.d_weather.count())
