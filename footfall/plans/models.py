"""Statistical reports: weather effects, footfall profiles and a visitor forecast.

Correlation and the least-squares line are closed-form aggregates (sums of
products), so they run as ordinary grouped aggregates. Clustering and the
forecast use Spark's own machine-learning library, which trains on the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.reports import _with_calendar, _with_device_name, _with_temperature
from footfall.session import checkpoint_dir


def temperature_visitor_correlation(star) -> DataFrame:
    """Pearson correlation of counter and temperature over each device name's facts.

    NULL when a name has fewer than two facts or either value is constant.
    """
    joined = _with_device_name(_with_temperature(star.facts, star), star)
    x, y = F.col("counter").cast("double"), F.col("temperature")
    agg = joined.groupBy("device_name").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.covar_pop(x, y).alias("_sxy"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
        (F.min(x) < F.max(x)).alias("_x_varies"),
        (F.min(y) < F.max(y)).alias("_y_varies"),
    )
    defined = (F.col("n_readings") >= 2) & F.col("_x_varies") & F.col("_y_varies")
    r = F.try_divide(F.col("_sxy"), F.col("_sx") * F.col("_sy"))
    return agg.select("device_name", "n_readings", F.when(defined, r).alias("correlation"))


def weather_effect_regression(star) -> DataFrame:
    """Per device name, least-squares line of daily visitors on the day's mean temperature."""
    joined = _with_device_name(_with_temperature(star.facts, star), star)
    days = joined.groupBy("device_name", "date_dim_id").agg(
        F.sum("counter").cast("double").alias("y"),
        # An exact mean: equal temperatures must give equal means, whatever the number of facts.
        F.avg(F.col("temperature").cast("decimal(24,12)")).cast("double").alias("x"),
    )
    agg = days.groupBy("device_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("x", "y").alias("_sxy"),
        F.var_pop("x").alias("_sxx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        (F.min("x") < F.max("x")).alias("_x_varies"),
    )
    defined = (F.col("n_days") >= 2) & F.col("_x_varies")
    slope = F.when(defined, F.col("_sxy") / F.col("_sxx"))
    return agg.select(
        "device_name", "n_days",
        slope.alias("slope"),
        F.when(defined, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
    )


def hourly_profiles(star) -> DataFrame:
    """Each device name's share of its visitors per hour of day, as 24 columns h00..h23.

    Shares come from one aggregate per (name, hour) and a window over each
    name's 24 rows at most.
    """
    facts = star.facts.withColumn("hour", (F.col("time_dim_id") / 100).cast("int"))
    per_hour = _with_device_name(facts, star).groupBy("device_name", "hour").agg(
        F.sum("counter").cast("double").alias("v")
    )
    total = F.sum("v").over(Window.partitionBy("device_name"))
    shares = per_hour.withColumn("share", F.when(total > 0, F.col("v") / total).otherwise(F.lit(0.0)))
    return shares.groupBy("device_name").agg(
        *[F.sum(F.when(F.col("hour") == h, F.col("share")).otherwise(F.lit(0.0))).alias(f"h{h:02d}")
          for h in range(24)]
    )


def device_profile_clustering(star, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster device names by the shape of their day (share of visitors per hour).

    Returns device_name, cluster and the hour of day in which the cluster's
    share of visitors peaks, so that a cluster reads as e.g. "morning commuters".
    """
    checkpoint_dir(star.spark)
    # One row for each name; counting, training and the result all read them.
    profiles = hourly_profiles(star).checkpoint()
    features = VectorAssembler(inputCols=[f"h{i:02d}" for i in range(24)], outputCol="features").transform(profiles)
    n = features.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    centers = model.clusterCenters()
    peak = {i: int(max(range(24), key=lambda h: c[h])) for i, c in enumerate(centers)}
    peak_hour = F.create_map(*[x for i, h in peak.items() for x in (F.lit(i), F.lit(h))])
    return clustered.select(
        "device_name", F.col("cluster").cast("int").alias("cluster"),
        F.element_at(peak_hour, F.col("cluster")).alias("cluster_peak_hour"),
    )


FORECAST_FEATURES = ["day_of_week", "month_actual", "weekend_indr", "hour", "temperature", "wind_speed", "weather_code"]


def _hourly_training_rows(star) -> DataFrame:
    facts = star.facts.withColumn("hour", (F.col("time_dim_id") / 100).cast("int"))
    joined = _with_calendar(
        _with_temperature(facts, star, "wind_speed", "weather_code"),
        star, "day_of_week", "month_actual", "weekend_indr",
    )
    joined = _with_device_name(joined, star)
    return joined.groupBy("device_name", "date_dim_id", "hour").agg(
        F.sum("counter").cast("double").alias("visitors"),
        F.first("day_of_week").alias("day_of_week"),
        F.first("month_actual").alias("month_actual"),
        F.first("weekend_indr").cast("int").alias("weekend_indr"),
        F.avg("temperature").alias("temperature"),
        F.avg("wind_speed").alias("wind_speed"),
        F.max("weather_code").cast("int").alias("weather_code"),
    )


def _train_forecast(rows: DataFrame, seed: int) -> PipelineModel:
    """Boosted trees for hourly visitors.

    The device is one categorical feature, which the trees split into groups of
    names. A column for each name would make every training row as wide as the
    register is long.
    """
    device_idx = StringIndexer(inputCol="device_name", outputCol="device_idx", handleInvalid="keep").fit(rows)
    assembler = VectorAssembler(inputCols=["device_idx", *FORECAST_FEATURES], outputCol="features")
    # Each name needs a bin, and so do names not seen in training.
    bins = max(32, len(device_idx.labels) + 1)
    gbt = GBTRegressor(featuresCol="features", labelCol="visitors", maxIter=20, maxDepth=5, maxBins=bins, seed=seed)
    return Pipeline(stages=[device_idx, assembler, gbt]).fit(rows)


def visitor_forecast(star, horizon_days: int = 7, seed: int = 7) -> DataFrame:
    """Visitors per device name and hour for the days after the last loaded day.

    A gradient-boosted tree model learns hourly visitors from the device, the
    calendar, the hour and the weather. Future weather is unknown, so every
    hour of a device name is forecast with the mean weather of that hour over the
    name's own last seven days with facts, or, for an hour it lacks there, over
    those of all names. Every name that has facts gets all 24 hours.
    """
    rows = _hourly_training_rows(star)
    checkpoint_dir(rows.sparkSession)
    # Training and the recent weather read these rows many times.
    rows = rows.checkpoint()
    model = _train_forecast(rows, seed)

    last = rows.agg(F.max("date_dim_id")).head()[0]
    if last is None:
        return rows.sparkSession.createDataFrame(
            [], "device_name string, date_dim_id int, hour int, predicted_visitors double"
        )
    last_day = F.make_date(F.lit(last // 10000), F.lit(last // 100 % 100), F.lit(last % 100))
    day = F.make_date((F.col("date_dim_id") / 10000).cast("int"), (F.col("date_dim_id") / 100 % 100).cast("int"),
                      (F.col("date_dim_id") % 100).cast("int"))
    dated = rows.withColumn("_d", day)
    last_days = dated.groupBy("device_name").agg(F.max("_d").alias("_last"))
    recent = dated.join(last_days, "device_name").where(F.col("_d") > F.date_sub("_last", 7))
    means = lambda prefix: [F.avg("temperature").alias(f"{prefix}temperature"), F.avg("wind_speed").alias(f"{prefix}wind_speed"),
                            F.max("weather_code").alias(f"{prefix}weather_code")]
    usual = recent.agg(*means("any_"))
    by_hour = recent.groupBy("hour").agg(*means("all_"))
    known = ["temperature", "wind_speed", "weather_code"]
    weather = (
        last_days.select("device_name", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .join(recent.groupBy("device_name", "hour").agg(*means("")), ["device_name", "hour"], "left")
        .join(F.broadcast(by_hour), "hour", "left").crossJoin(F.broadcast(usual))  # one row
        .select("device_name", "hour", *(F.coalesce(c, f"all_{c}", f"any_{c}").alias(c) for c in known))
    )
    # Each (device name, hour) row is repeated once per horizon day.
    horizon = F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon_days))
    future = weather.withColumn("d", F.explode(horizon)).select(
        "device_name", "hour", "temperature", "wind_speed", "weather_code",
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("int").alias("date_dim_id"),
        (F.weekday("d") + 1).alias("day_of_week"), F.month("d").alias("month_actual"),
        (F.weekday("d") >= 5).cast("int").alias("weekend_indr"),
    )
    scored = model.transform(future)
    return scored.select(
        "device_name", "date_dim_id", "hour",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_visitors"),
    )
