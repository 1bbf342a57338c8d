"""Footfall reports over the star.

Every report takes a star (stored or derived) and returns a lazy DataFrame.
Reports group by the device dimension's `device_name`, never by the name a
payload sent, and add `counter` up as stored. The date and time dimensions
have a fixed size and are broadcast; how the device and weather dimensions are
joined is left to the planner, which knows their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Defaults of the day-level reports: the two dense days of the feed.
MONDAY_ID = 20231016
TUESDAY_ID = 20231017


def _with_device_name(facts: DataFrame, star) -> DataFrame:
    devices = star.d_device.select("device_dim_id", "device_name")
    return facts.join(devices, "device_dim_id")


def _with_temperature(facts: DataFrame, star, *extra: str) -> DataFrame:
    members = star.d_weather.select("weather_dim_id", "temperature", *extra)
    return facts.join(members, "weather_dim_id")


def _visitors(col: str = "counter"):
    return F.sum(col).cast("bigint").alias("visitors")


def _n_readings():
    return F.count(F.lit(1)).alias("n_readings")


# ---- the example queries of the warehouse ---------------------------------


def count_history(star) -> DataFrame:
    """Number of history rows, repeats from different polls included."""
    return star.arrived.agg(F.count(F.lit(1)).alias("n_rows"))


def list_weather(star) -> DataFrame:
    """Every weather member."""
    return star.d_weather


def count_facts(star) -> DataFrame:
    """Number of facts."""
    return star.facts.agg(F.count(F.lit(1)).alias("n_rows"))


def preview_facts(star, n: int = 2) -> DataFrame:
    """The first n facts by primary key (a top-n, not a full sort)."""
    return star.facts.orderBy("device_dim_id", "date_dim_id", "time_dim_id").limit(n)


def list_devices(star) -> DataFrame:
    """Every device."""
    return star.d_device


def distinct_day_periods(star) -> DataFrame:
    """The distinct day-period names."""
    return star.d_time.select("day_time_name").distinct()


def distinct_dates(star) -> DataFrame:
    """Distinct whole rows of the date dimension."""
    return star.d_date.distinct()


def preview_history(star, n: int = 2) -> DataFrame:
    """The first n history rows by id."""
    return star.history.orderBy("id").limit(n)


def distinct_history_readings(star) -> DataFrame:
    """Distinct (nodeid, time) of the history, node ids compared exactly."""
    return star.arrived.select("nodeid", "time").distinct()


def list_times(star) -> DataFrame:
    """Every minute of the time dimension."""
    return star.d_time


def temperature_frequency(star) -> DataFrame:
    """Weather members per temperature, most frequent first (members, not readings)."""
    return (
        star.d_weather.groupBy("temperature")
        .agg(F.count("weather_dim_id").alias("n_members"))
        .orderBy(F.desc("n_members"), F.asc("temperature"))
    )


def count_facts_on_date(star, date_id: int = MONDAY_ID) -> DataFrame:
    """Number of facts on one day (0 if none)."""
    return star.day(date_id, "date_dim_id").agg(F.count(F.lit(1)).alias("n_rows"))


def readings_with_temperature(star, date_id: int = TUESDAY_ID) -> DataFrame:
    """Each fact of a day with its device name and its weather member's temperature."""
    facts = star.day(date_id, "device_dim_id", "date_dim_id", "time_dim_id", "weather_dim_id", "temperature")
    return _with_device_name(facts, star).select("device_name", "date_dim_id", "time_dim_id", "weather_dim_id", "temperature")


def default_device_name(star) -> str:
    """The name of device 1 (one row of the device dimension)."""
    row = star.d_device.filter(F.col("device_dim_id") == 1).select("device_name").head()
    return row[0] if row else None


def device_temperature_timeline(star, date_id: int = TUESDAY_ID, device_name: str | None = None) -> DataFrame:
    """Distinct (minute, temperature) of one named device on one day."""
    name = default_device_name(star) if device_name is None else device_name
    devices = star.d_device.filter(F.col("device_name") == F.lit(name)).select("device_dim_id")
    facts = star.day(date_id, "device_dim_id", "time_dim_id", "temperature").join(devices, "device_dim_id")
    return facts.select("time_dim_id", "temperature").distinct()


def readings_per_device(star, date_id: int = MONDAY_ID) -> DataFrame:
    """Facts per device name on one day; every fact has a weather member."""
    return _with_device_name(star.day(date_id, "device_dim_id"), star).groupBy("device_name").agg(_n_readings())


def visitors_per_device(star, date_id: int = TUESDAY_ID) -> DataFrame:
    """Visitors per device name on one day: the flagship report."""
    return _with_device_name(star.day(date_id, "device_dim_id", "counter"), star).groupBy("device_name").agg(_visitors())


def _cold_facts(star, date_id: int, threshold: float) -> DataFrame:
    facts = star.day(date_id, "device_dim_id", "counter", "temperature")
    return _with_device_name(facts.filter(F.col("temperature") < F.lit(float(threshold))), star)


def visitors_below_temperature(star, date_id: int = TUESDAY_ID, threshold: float = 3) -> DataFrame:
    """Visitors per device name on one day, minutes strictly colder than the threshold."""
    return _cold_facts(star, date_id, threshold).groupBy("device_name").agg(_visitors())


def readings_below_temperature(star, date_id: int = TUESDAY_ID, threshold: float = 3) -> DataFrame:
    """Facts per device name on one day strictly colder than the threshold."""
    return _cold_facts(star, date_id, threshold).groupBy("device_name").agg(_n_readings())


def visitors_on_weekday(star, date_id: int = TUESDAY_ID, day_name: str = "Tuesday") -> DataFrame:
    """Visitors per device name on one day, only if that day is the given weekday."""
    day = F.broadcast(
        star.d_date.filter((F.col("date_dim_id") == date_id) & (F.col("day_name") == F.lit(day_name)))
        .select("date_dim_id")
    )
    facts = star.day(date_id, "device_dim_id", "date_dim_id", "counter").join(day, "date_dim_id")
    return _with_device_name(facts, star).groupBy("device_name").agg(_visitors())


def visitors_in_time_range(star, start: int = 1000, end: int = 1200) -> DataFrame:
    """Visitors per device name over all days within an inclusive HHMM range."""
    facts = star.facts.filter(F.col("time_dim_id").between(start, end))
    return _with_device_name(facts, star).groupBy("device_name").agg(_visitors())


# ---- footfall series ---------------------------------------------------------


def daily_visitors_by_device(star) -> DataFrame:
    """Visitors and counted minutes per device name and day."""
    return (
        _with_device_name(star.facts, star)
        .groupBy("device_name", "date_dim_id")
        .agg(_visitors(), _n_readings())
    )


def hourly_visitors_by_device(star) -> DataFrame:
    """Visitors per device name, day and hour of day."""
    facts = star.facts.withColumn("hour", (F.col("time_dim_id") / 100).cast("int"))
    return _with_device_name(facts, star).groupBy("device_name", "date_dim_id", "hour").agg(_visitors())


def weekly_visitors_by_device(star) -> DataFrame:
    """Visitors and facts per device name and ISO week (Monday to Sunday, numbered within the ISO year)."""
    joined = _with_device_name(_with_calendar(star.facts, star, "date_actual"), star)
    return joined.groupBy(
        "device_name", F.expr("cast(extract(YEAROFWEEK from date_actual) as int)").alias("iso_year"),
        F.weekofyear("date_actual").alias("iso_week"),
    ).agg(_visitors(), F.count(F.lit(1)).alias("n_readings"))


def visitors_by_day_period(star) -> DataFrame:
    """Visitors and facts per device name and period of the day."""
    periods = F.broadcast(star.d_time.select("time_dim_id", "day_time_name"))
    joined = _with_device_name(star.facts.join(periods, "time_dim_id"), star)
    return joined.groupBy("device_name", "day_time_name").agg(_visitors(), _n_readings())


def _with_calendar(facts: DataFrame, star, *columns: str) -> DataFrame:
    days = F.broadcast(star.d_date.select("date_dim_id", *columns))
    return facts.join(days, "date_dim_id")


def visitors_by_weekday(star) -> DataFrame:
    """Visitors per device name and weekday, with the number of contributing days."""
    joined = _with_device_name(_with_calendar(star.facts, star, "day_name"), star)
    return joined.groupBy("device_name", "day_name").agg(
        _visitors(), F.countDistinct("date_dim_id").alias("n_days")
    )


def visitors_by_temperature(star) -> DataFrame:
    """Visitors and facts per device name and exact temperature."""
    joined = _with_device_name(_with_temperature(star.facts, star), star)
    return joined.groupBy("device_name", "temperature").agg(_visitors(), _n_readings())


def visitors_by_weather_condition(star) -> DataFrame:
    """Visitors and facts per device name and weather description."""
    members = star.d_weather.select("weather_dim_id", "weather_code_desc")
    joined = _with_device_name(star.facts.join(members, "weather_dim_id"), star)
    return joined.groupBy("device_name", "weather_code_desc").agg(_visitors(), _n_readings())


def weekend_weekday_visitors(star) -> DataFrame:
    """Visitors per device name on weekend days against working days."""
    joined = _with_device_name(_with_calendar(star.facts, star, "weekend_indr"), star)
    return joined.groupBy("device_name", "weekend_indr").agg(
        _visitors(), F.countDistinct("date_dim_id").alias("n_days")
    )


def monthly_visitors_by_device(star) -> DataFrame:
    """Visitors and facts per device name and calendar month."""
    joined = _with_device_name(_with_calendar(star.facts, star, "year_actual", "month_actual"), star)
    return joined.groupBy("device_name", "year_actual", "month_actual").agg(_visitors(), _n_readings())


def top_devices_per_day(star, k: int = 3) -> DataFrame:
    """The k busiest device names of each day (ties by name in binary order).

    Ranking runs on the daily series, so a day holds at most one row per
    device name, however many facts it has.
    """
    daily = daily_visitors_by_device(star)
    order = Window.partitionBy("date_dim_id").orderBy(F.desc("visitors"), F.asc("device_name"))
    ranked = daily.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("date_dim_id", "rank", "device_name", "visitors")


def _day_number(date_id: F.Column) -> F.Column:
    d = F.make_date((date_id / 10000).cast("int"), ((date_id / 100) % 100).cast("int"), (date_id % 100).cast("int"))
    return F.unix_date(d)


def rolling_7day_visitors(star) -> DataFrame:
    """Visitors of the seven calendar days ending on each day a device name has facts.

    The window runs over the daily series (one row per device name and day),
    so a partition holds at most one row per calendar day.
    """
    daily = daily_visitors_by_device(star).withColumn("_day", _day_number(F.col("date_dim_id")))
    week = Window.partitionBy("device_name").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("device_name", "date_dim_id", F.sum("visitors").over(week).cast("bigint").alias("visitors_7d"))


def visitor_share_by_device_day(star) -> DataFrame:
    """Each device name's share of the network's visitors per day."""
    daily = daily_visitors_by_device(star)
    total = F.sum("visitors").over(Window.partitionBy("date_dim_id"))
    return daily.select(
        "device_name", "date_dim_id", "visitors",
        F.when(total != 0, F.col("visitors") / total).alias("share"),
    )


def direction_balance_by_device(star) -> DataFrame:
    """Walking-direction totals per device name and day."""
    joined = _with_device_name(star.facts, star)
    agg = joined.groupBy("device_name", "date_dim_id").agg(
        F.sum("ltr").cast("bigint").alias("ltr_total"), F.sum("rtl").cast("bigint").alias("rtl_total")
    )
    return agg.withColumn("net_flow", F.col("ltr_total") - F.col("rtl_total"))


def device_daily_coverage(star) -> DataFrame:
    """Minutes per device and day that have a fact, and their share of the 1,440."""
    agg = star.facts.groupBy("device_dim_id", "date_dim_id").agg(F.count(F.lit(1)).alias("n_minutes"))
    return agg.withColumn("coverage", F.col("n_minutes") / F.lit(1440.0))


def silent_devices(star) -> DataFrame:
    """Registered devices without any fact."""
    active = star.facts.select("device_dim_id").distinct()
    return star.d_device.join(active, "device_dim_id", "left_anti").select(
        "device_dim_id", "device_node_id", "device_name"
    )


def device_last_seen(star) -> DataFrame:
    """Last fact (date, then minute) and number of active days of every registered device."""
    per_device = star.facts.groupBy("device_dim_id").agg(
        F.max(F.struct("date_dim_id", "time_dim_id")).alias("last"),
        F.countDistinct("date_dim_id").alias("n_active_days"),
    )
    joined = star.d_device.select("device_dim_id", "device_name").join(per_device, "device_dim_id", "left")
    return joined.select(
        "device_dim_id", "device_name",
        F.col("last.date_dim_id").alias("last_date_dim_id"),
        F.col("last.time_dim_id").alias("last_time_dim_id"),
        F.coalesce("n_active_days", F.lit(0)).cast("bigint").alias("n_active_days"),
    )


def peak_hour_by_device(star) -> DataFrame:
    """Each device name's busiest hour of day over all days, with its visitors and share of the day total.

    The ranking runs over at most 24 rows per name (one per hour), ties broken
    by the earlier hour.
    """
    facts = star.facts.withColumn("hour", (F.col("time_dim_id") / 100).cast("int"))
    per_hour = _with_device_name(facts, star).groupBy("device_name", "hour").agg(_visitors())
    total = F.sum("visitors").over(Window.partitionBy("device_name"))
    ranked = per_hour.withColumn("_total", total).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("device_name").orderBy(F.desc("visitors"), "hour"))
    )
    return ranked.filter(F.col("_rank") == 1).select(
        "device_name", F.col("hour").alias("peak_hour"), "visitors",
        F.when(F.col("_total") != 0, F.col("visitors") / F.col("_total")).alias("share_of_day"),
    )


def event_impact_by_device(star, first_date: int = MONDAY_ID, last_date: int = TUESDAY_ID) -> DataFrame:
    """Visitors of each place during an event, and what the same readings would bring at the usual level.

    The usual level is the mean counter of the place, weekday and hour outside
    the event. Readings without one are left out, so visitors and expected
    cover the same readings, however often polls were made.
    """
    day = F.to_date(F.col("date_dim_id").cast("string"), "yyyyMMdd")
    level = ["device_name", "weekday", "hour"]
    facts = _with_device_name(star.facts, star).select(
        "device_name", F.weekday(day).alias("weekday"), (F.col("time_dim_id") / 100).cast("int").alias("hour"),
        "counter", F.col("date_dim_id").between(first_date, last_date).alias("in_event"),
    )
    during, outside = F.when(F.col("in_event"), F.col("counter")), F.when(~F.col("in_event"), F.col("counter"))
    levels = facts.groupBy(*level).agg(
        F.count(during).alias("n_readings"), F.sum(during).alias("visitors"), F.avg(outside).alias("usual")
    ).where("n_readings > 0 and usual is not null")
    return levels.groupBy("device_name").agg(
        F.sum("n_readings").alias("n_readings"), F.sum("visitors").alias("visitors"),
        F.sum(F.col("n_readings") * F.col("usual")).alias("expected"),
    ).withColumn("impact", F.when(F.col("expected") != 0, F.col("visitors") / F.col("expected")))
