"""Date, time and device dimensions.

The date and time dimensions are generated with `spark.range` and built-in
date functions; the device dimension is the counter register, checked for
node ids that would make a reading match two devices.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.calendar import calendar_attributes, clock_attributes


@dataclass(frozen=True)
class Calendar:
    """The days the date dimension covers; readings outside them cannot become facts."""

    first_day: _dt.date = _dt.date(2023, 1, 1)
    last_day: _dt.date = _dt.date(2024, 12, 31)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1


DEFAULT_CALENDAR = Calendar()


class DuplicateNodeIdError(ValueError):
    """The device register lists a node id on more than one row."""


def build_date_dimension(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day of the calendar with the 29 calendar attributes, in key order."""
    days = spark.range(calendar.days).select(
        F.date_add(F.lit(calendar.first_day), F.col("id").cast("int")).alias("d")
    )
    return days.select(*calendar_attributes(F.col("d"))).orderBy("date_dim_id")


def build_time_dimension(spark: SparkSession, timezone: str = "UTC") -> DataFrame:
    """1,440 rows, one per minute of the day, in key order. `timezone` is a label only."""
    minutes = spark.range(24 * 60).select(F.col("id").cast("int").alias("m"))
    return minutes.select(*clock_attributes(F.col("m"), timezone)).orderBy("time_dim_id")


def build_device_dimension(register: DataFrame) -> DataFrame:
    """The register as the device dimension; raises if a node id appears twice.

    The check is an aggregate over the register, so only the offending node ids
    (if any) reach the driver.
    """
    columns = [f.name for f in schemas.D_DEVICE.fields]
    devices = register.select(*[F.col(c).cast(schemas.D_DEVICE[c].dataType) for c in columns])
    repeated = (
        devices.groupBy("device_node_id").count().filter(F.col("count") > 1).limit(5).collect()
    )
    if repeated:
        ids = ", ".join(repr(r["device_node_id"]) for r in repeated)
        raise DuplicateNodeIdError(f"device register lists node id(s) {ids} more than once")
    return devices
