"""Polls loaded later, stuck counters, an event's effect and late totals, against plain Python."""

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest
from footfall.plans.reports import event_impact_by_device
from footfall.plans.star import DerivedStar
from footfall.plans.warehouse import Warehouse
from tests import golden
from tests.conftest import rows

TABLES = ("fact_footfall", "reading_history", "staging_rejects", "fact_rejects", "d_weather")


def test_stopped_revision_of_rejects_loses_none(spark, scratch):
    landing = golden.golden_landing(spark)
    wh = Warehouse(spark, scratch)
    wh.init(landing.device_register)
    wh.load(landing)
    expected = rows(wh.read("fact_rejects"))
    # As a run leaves it that stopped after it had emptied the old list.
    wh.write(wh.read("fact_rejects"), "fact_rejects_revised", "overwrite")
    wh.clear("fact_rejects")
    wh.revise_rejects("fact_rejects", spark.createDataFrame([], "poll_id long, pos int, new_reason string"))
    assert rows(wh.read("fact_rejects")) == expected
    assert wh.read("fact_rejects_revised").isEmpty()


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return DerivedStar.read(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def facts(star):
    names = {r.device_dim_id: r.device_name for r in star.d_device.collect()}
    day = lambda d: dt.datetime(d // 10000, d // 100 % 100, d % 100)
    return names, sorted(
        (r.device_dim_id, day(r.date_dim_id) + dt.timedelta(minutes=r.time_dim_id // 100 * 60 + r.time_dim_id % 100), r.counter) for r in star.facts.collect())


def test_event_impact(star, facts):
    names, found = facts
    in_event = lambda at: dt.datetime(2023, 10, 16) <= at < dt.datetime(2023, 10, 18)
    usual, event = defaultdict(list), defaultdict(list)
    for device, at, counter in found:
        (event if in_event(at) else usual)[names[device], at.weekday(), at.hour].append(counter)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for key, counters in event.items():
        if key in usual:
            place = expected[key[0]]
            place[0] += len(counters)
            place[1] += sum(counters)
            place[2] += len(counters) * sum(usual[key]) / len(usual[key])
    got = {r.device_name: r for r in event_impact_by_device(star).collect()}
    assert expected and set(got) == set(expected)
    for name, (n, visitors, level) in expected.items():
        assert (got[name].n_readings, got[name].visitors) == (n, visitors)
        assert got[name].expected == pytest.approx(level)
        assert got[name].impact == (pytest.approx(visitors / level) if level else None)
