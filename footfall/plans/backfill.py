"""Backfills in landing order.

`backfill_by_day` loads the polls one landing day at a time, each day onto the
warehouse the earlier days left, as a daily production load would have.

`warehouse_growth_by_day` gives the same per-day table sizes in one pass. A
load in arrival order keeps, per fact key, the first reading; it gives
history ids and weather ids in arrival order too. So the warehouse after the
polls landed up to day D holds exactly the facts whose winning reading
landed by D, the history rows of polls landed by D, and the weather members
whose first poll landed by D. Counting those per landing day and summing
them up to each day equals loading day by day, without one load per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators.star import weather_members
from footfall.plans.star import DerivedStar
from footfall.plans.warehouse import Warehouse
from footfall.sources.landing import Landing


def warehouse_growth_by_day(star: DerivedStar) -> DataFrame:
    """Facts, history rows and weather members in the warehouse after each landing date's load."""
    landing = star.landing
    polls = landing.polls().select("poll_id", F.to_date("landed_at").alias("landed_date"))
    first = F.min(F.struct("landed_at", "poll_id")).alias("w")
    winners = star.fact_candidates.groupBy(*schemas.FACT_KEY).agg(first).select(
        F.to_date("w.landed_at").alias("landed_date"), F.lit(1).alias("facts"), F.lit(0).alias("history"),
        F.lit(0).alias("members"),
    )
    history = star.staged.select(
        F.to_date("landed_at").alias("landed_date"), F.lit(0).alias("facts"), F.lit(1).alias("history"),
        F.lit(0).alias("members"),
    )
    members = weather_members(star.staged).select(
        F.to_date("landed_at").alias("landed_date"), F.lit(0).alias("facts"), F.lit(0).alias("history"),
        F.lit(1).alias("members"),
    )
    days = polls.select("landed_date").distinct().select(
        "landed_date", F.lit(0).alias("facts"), F.lit(0).alias("history"), F.lit(0).alias("members")
    )
    per_day = (
        winners.unionByName(history).unionByName(members).unionByName(days)
        .groupBy("landed_date")
        .agg(F.sum("facts").alias("f"), F.sum("history").alias("h"), F.sum("members").alias("m"))
    )
    # One row per landing date: the running sums run over a table of days.
    upto = Window.orderBy("landed_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "landed_date",
        F.sum("f").over(upto).cast("bigint").alias("n_facts"),
        F.sum("h").over(upto).cast("bigint").alias("n_history"),
        F.sum("m").over(upto).cast("bigint").alias("n_weather_members"),
    )


def backfill_by_day(spark: SparkSession, landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Load the polls landing day by landing day, oldest first; returns the table sizes after each day.

    The warehouse must be initialised. One load runs per landing date, so use
    this for a backfill that should leave exactly the daily loads' trail; the
    one-pass `warehouse_growth_by_day` gives the same sizes.
    """
    dated = landing.poll_log.select("poll_id", F.to_date("landed_at").alias("landed_date"))
    days = sorted(r[0] for r in dated.select("landed_date").distinct().collect())
    rows = []
    for day in days:
        batch = landing.restrict(dated.filter(F.col("landed_date") == F.lit(day)))
        warehouse.load(batch)
        rows.append((day, warehouse.count("fact_footfall"), warehouse.count("reading_history"),
                     warehouse.count("d_weather")))
    return spark.createDataFrame(
        rows, "landed_date date, n_facts bigint, n_history bigint, n_weather_members bigint"
    )
