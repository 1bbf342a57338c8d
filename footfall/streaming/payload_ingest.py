"""Load polls continuously from landed JSON poll lines.

Each poll line (see `footfall.sources.payloads`) holds both API responses of
one poll, so a micro-batch always holds whole polls and carries its records
with it: nothing already landed is re-read. A line may carry `landed_at`,
`collector` and the two API statuses; a line without `landed_at` is ordered
by the modification time of its file. The rest is the batch load: stage,
refresh, archives, each step skipping rows already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.operators.readings import enrich_readings
from footfall.plans.warehouse import Warehouse
from footfall.sources import archive
from footfall.sources.landing import Landing
from footfall.sources.payloads import POLL_PAYLOAD, sensor_rows, weather_rows
from footfall.streaming.ingest import ensure_warehouse

POLL_LINE = T.StructType(POLL_PAYLOAD.fields + [
    T.StructField("landed_at", T.StringType()),
    T.StructField("collector", T.StringType()),
    T.StructField("sensor_status", T.ShortType()),
    T.StructField("weather_status", T.ShortType()),
])


def poll_line_stream(spark: SparkSession, payload_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll lines as a stream, with the file's modification time for lines without landed_at."""
    reader = spark.readStream.schema(POLL_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.json(payload_dir)
    return lines.withColumn("_file_time", F.col("_metadata.file_modification_time"))


def landing_of_lines(lines: DataFrame, register: DataFrame, codes: DataFrame) -> Landing:
    """The batch of poll lines as landed tables."""
    landed = F.coalesce(F.col("landed_at").try_cast("timestamp_ntz"), F.col("_file_time").cast("timestamp_ntz"))
    poll_log = lines.select(
        "poll_id", "collector", F.col("polled_at").try_cast("timestamp_ntz").alias("polled_at"),
        landed.alias("landed_at"), "sensor_status", "weather_status",
    )
    # A line without landed_at that lands twice has two file times; the poll landed at the earlier one.
    earliest = poll_log.groupBy("poll_id").agg(
        F.min(F.struct("landed_at", "collector", "polled_at", "sensor_status", "weather_status")).alias("first")
    ).select("poll_id", "first.*")
    return Landing(
        poll_log=earliest.select(*[F.col(f.name).cast(f.dataType) for f in schemas.POLL_LOG.fields]),
        sensor_records=sensor_rows(lines),
        weather_responses=weather_rows(lines),
        device_register=register,
        weather_codes=codes,
    )


def start_payload_ingest(spark: SparkSession, payload_dir: str, register: DataFrame, codes: DataFrame,
                         warehouse_dir: str, checkpoint_location: str, archive_dir: str | None = None,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading poll lines as they land; `trigger` defaults to every 12 minutes."""
    wh = Warehouse(spark, warehouse_dir)
    ensure_warehouse(wh, register)

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        landing = landing_of_lines(batch, register, codes)
        if archive_dir is not None:
            polls = landing.polls()
            archive.archive_raw_csv(spark, landing.records(), polls, f"{archive_dir}/raw")
            archive.archive_enriched_csv(spark, enrich_readings(landing), polls, f"{archive_dir}/enriched")
        wh.load(landing)

    stream = poll_line_stream(spark, payload_dir, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"processingTime": "12 minutes"})).start())
