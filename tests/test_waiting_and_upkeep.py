"""Readings loaded later, merged files, the published flat table and other sources of polls."""

import datetime as dt
import os
import random
from dataclasses import replace

import pytest

from footfall.operators.dimensions import Calendar
from footfall.plans.warehouse import Warehouse
from footfall.sources.landing import Landing
from footfall.sources.legacy_archive import COLUMNS, read_legacy_archive

from .conftest import rows

LONG = Calendar(last_day=dt.date(2025, 12, 31))


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The polls of one autumn, so that tables have few days."""
    whole = Landing.read(spark, f"{data_dir}/sf0.001")
    return whole.restrict(whole.polls().where("polled_at between '2023-09-20' and '2023-11-10'"))


def _loaded(spark, path, landing, register=None, calendar=Calendar()):
    wh = Warehouse(spark, path, calendar)
    wh.init(landing.device_register if register is None else register)
    wh.load(landing)
    return wh


def test_legacy_files(spark, landing, scratch):
    header = ",".join(COLUMNS)
    # Made-up polls with a line break, quotes and spaces in names.
    files = {
        "visitors_17_10_2023_10_01.csv": ['B,"two\nlines",7,5,2023-10-17 10:00:00,0,0,2.9,5.0,3,x', 'A," ""q"" ",,6,,"",0,2.9,5.0,3,x'],
        "visitors_01_02_2024_00_59.csv": ["C,c,1,1,2024-02-01 00:58:00,0,0,,5.0,3,x"], "notes.csv": ["D,d,1,1,,0,0,,,,x"],
    }
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write("\n".join([header, *lines]) + "\n")
    polls = read_legacy_archive(spark, scratch, landing.device_register, landing.weather_codes)
    assert rows(polls.sensor_records.drop("extra")) == [
        (202310171001, 0, "B", "two\nlines", "7", "5", "2023-10-17 10:00:00", "0", "0"),
        (202310171001, 1, "A", ' "q" ', None, "6", None, None, "0"),
        (202402010059, 0, "C", "c", "1", "1", "2024-02-01 00:58:00", "0", "0"),
    ]
    assert rows(polls.poll_log.select("poll_id", "polled_at")) == [
        (202310171001, dt.datetime(2023, 10, 17, 10, 1)), (202402010059, dt.datetime(2024, 2, 1, 0, 59))]
    assert rows(polls.weather_responses.select("poll_id", "temperature")) == [(202310171001, "2.9"), (202402010059, None)]
