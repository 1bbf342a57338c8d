"""Calendar and clock attributes for the date and time dimensions.

Every attribute is built from integer date parts, never from `date_format`,
so the result does not depend on the session time zone or locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first, and month names, January first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June", "July", "August",
    "September", "October", "November", "December",
]
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]

# Periods of the day as inclusive ranges of the minute of the day; other minutes
# are Night. Evening ends at 22:29.
DAY_PERIODS = [
    ("Morning", 5 * 60, 8 * 60 - 1),
    ("AM", 8 * 60, 12 * 60 - 1),
    ("PM", 12 * 60, 18 * 60 - 1),
    ("Evening", 18 * 60, 22 * 60 + 29),
]
NIGHT = "Night"


def _pick(names, one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), one_based_index)


def calendar_attributes(d: Column) -> list[Column]:
    """The 29 calendar columns of the date dimension for a date column, in table order."""
    year, month, day = F.year(d), F.month(d), F.dayofmonth(d)
    weekday = F.weekday(d)  # Monday 0 .. Sunday 6
    quarter_start = F.trunc(d, "quarter")
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return [
        (year * 10000 + month * 100 + day).cast("int").alias("date_dim_id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * 86400).alias("epoch"),
        F.concat(day.cast("string"), suffix).alias("day_suffix"),
        _pick(DAY_NAMES, weekday + 1).alias("day_name"),
        (weekday + 1).cast("int").alias("day_of_week"),
        day.cast("int").alias("day_of_month"),
        (F.datediff(d, quarter_start) + 1).cast("int").alias("day_of_quarter"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        (F.floor((day - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.format_string(
            "%d-W%02d-%d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d), weekday + 1
        ).alias("week_of_year_iso"),
        month.cast("int").alias("month_actual"),
        _pick(MONTH_NAMES, month).alias("month_name"),
        F.substring(_pick(MONTH_NAMES, month), 1, 3).alias("month_name_abbreviated"),
        F.quarter(d).cast("int").alias("quarter_actual"),
        _pick(QUARTER_NAMES, F.quarter(d)).alias("quarter_name"),
        year.cast("int").alias("year_actual"),
        F.date_sub(d, weekday).alias("first_day_of_week"),
        F.date_add(d, 6 - weekday).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(year, F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.format_string("%02d%04d", month, year).alias("mmyyyy"),
        F.format_string("%02d%02d%04d", month, day, year).alias("mmddyyyy"),
        (weekday >= 5).alias("weekend_indr"),
    ]


def day_period(minute_of_day: Column) -> Column:
    """Morning, AM, PM, Evening or Night for a minute of the day (0 to 1439)."""
    expr = None
    for name, first, last in DAY_PERIODS:
        cond = minute_of_day.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(NIGHT)


def clock_attributes(minute_of_day: Column, timezone: str = "UTC") -> list[Column]:
    """The columns of the time dimension for a minute of the day, in table order."""
    hour = F.floor(minute_of_day / 60).cast("int")
    minute_of_hour = (minute_of_day % 60).cast("int")
    return [
        (hour * 100 + minute_of_hour).cast("int").alias("time_dim_id"),
        F.format_string("%02d:%02d", hour, minute_of_hour).alias("time_of_day"),
        hour.alias("hour"),
        minute_of_day.cast("smallint").alias("minute"),
        day_period(minute_of_day).alias("day_time_name"),
        F.lit(timezone).alias("timezone"),
    ]


def time_key(ts: Column) -> Column:
    """HHMM key of a zoneless timestamp; seconds are cut off, no zone applied."""
    return (F.hour(ts) * 100 + F.minute(ts)).cast("int")


def date_key(d: Column) -> Column:
    """yyyymmdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def fact_minute(date_id: str = "date_dim_id", time_id: str = "time_dim_id") -> F.Column:
    """The minute that a date key (yyyymmdd) and a time key (HHMM) name, as a zoneless timestamp."""
    return F.expr(
        f"make_timestamp_ntz({date_id} div 10000, {date_id} div 100 % 100, {date_id} % 100, {time_id} div 100, {time_id} % 100, 0)"
    )
