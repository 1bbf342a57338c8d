"""Footfall warehouse on Spark.

Loads landed pedestrian-counter polls (sensor records plus the weather of the
poll) into a Parquet star schema with date, time, device and weather
dimensions, a reading history and reject tables, and answers footfall reports
over it. Every step is a DataFrame plan; a batch may hold any number of polls,
so a single poll, a multi-year backfill and a streaming micro-batch run the
same code.
"""

__version__ = "0.1.0"
