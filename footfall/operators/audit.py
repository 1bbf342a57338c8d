"""Constraint audit of the star.

Parquet enforces no primary key, foreign key or NOT NULL rule, so the audit
counts violations of each: rows whose primary key is NULL or shared, fact
rows pointing at a missing dimension row, and rows with NULL in a required
column. On a correct load every count is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMARY_KEYS = {
    "d_date": ["date_dim_id"],
    "d_time": ["time_dim_id"],
    "d_device": ["device_dim_id"],
    "d_weather": ["weather_dim_id"],
    "fact_footfall": ["device_dim_id", "date_dim_id", "time_dim_id"],
}

FOREIGN_KEYS = {
    "fk_device": ("device_dim_id", "d_device"),
    "fk_date": ("date_dim_id", "d_date"),
    "fk_time": ("time_dim_id", "d_time"),
    "fk_weather": ("weather_dim_id", "d_weather"),
}

# Columns that may be NULL; every other column is required.
NULLABLE = {"d_time": {"time_of_day"}, "fact_footfall": {"weather_dim_id"}}


def _one(name: str, value: F.Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations"
    )


def _pk_violations(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    bad = groups.filter(any_null | (F.col("_n") > 1))
    return _one(f"pk_{name}", F.sum("_n"), bad)


def _nn_violations(name: str, df: DataFrame) -> DataFrame:
    required = [c for c in df.columns if c not in NULLABLE.get(name, set())]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return _one(f"nn_{name}", F.count_if(any_null), df)


def audit_star_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """14 rows (constraint_name, violations) for the tables d_date, d_time, d_device, d_weather, fact_footfall."""
    parts = [_pk_violations(n, tables[n], k) for n, k in PRIMARY_KEYS.items()]
    facts = tables["fact_footfall"]
    for cname, (column, dim) in FOREIGN_KEYS.items():
        keys = tables[dim].select(F.col(column).alias("_k"))
        dangling = facts.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_k"), "left_anti")
        parts.append(_one(cname, F.count(F.lit(1)), dangling))
    parts += [_nn_violations(n, tables[n]) for n in PRIMARY_KEYS]
    return reduce(DataFrame.unionByName, parts)
