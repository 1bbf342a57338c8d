"""Declared schemas of the landing tables and of every warehouse table.

Landing values are kept as the text the APIs sent; the warehouse holds typed
columns. Reading always goes through these schemas, so an empty table or a
table partitioned on disk comes back with the same columns in the same order.
"""

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 18)


def _schema(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
SH, B, DT, TS = T.ShortType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()

# ---- landing tables -------------------------------------------------------

POLL_LOG = _schema([
    ("poll_id", L), ("collector", S), ("polled_at", TS), ("landed_at", TS),
    ("sensor_status", SH), ("weather_status", SH),
])

SENSOR_RECORDS = _schema([
    ("poll_id", L), ("pos", I), ("nodeid", S), ("name", S), ("counter", S),
    ("time", S), ("iso_time", S), ("ltr", S), ("rtl", S), ("extra", S),
])

WEATHER_RESPONSES = _schema([
    ("poll_id", L), ("temperature", S), ("windspeed", S), ("winddirection", S),
    ("weathercode", S), ("is_day", S), ("obs_time", S),
])

DEVICE_REGISTER = _schema([
    ("device_dim_id", I), ("device_node_id", S), ("device_name", S),
    ("device_type", S), ("device_type_code", SH), ("latitude", D), ("longitude", D),
])

WEATHER_CODES = _schema([("code", SH), ("description", S)])

# ---- readings before the warehouse ----------------------------------------

ENRICHED_READINGS = _schema([
    ("poll_id", L), ("pos", I), ("nodeid", S), ("name", S), ("counter", S),
    ("time", S), ("iso_time", S), ("ltr", S), ("rtl", S), ("temperature", S),
    ("windspeed", S), ("weathercode", S), ("weather_desc", S),
])

REJECTS = _schema([("poll_id", L), ("pos", I), ("reject_reason", S)])

# Rejects as stored, partitioned by the poll month (yyyymm); rejects are a
# small share of the readings, so a month per folder keeps files large.
STORED_REJECTS = _schema([("poll_id", L), ("pos", I), ("reject_reason", S), ("poll_date", DT), ("poll_month", I)])

# ---- warehouse tables -----------------------------------------------------

D_DATE = _schema([
    ("date_dim_id", I), ("date_actual", DT), ("epoch", L), ("day_suffix", S),
    ("day_name", S), ("day_of_week", I), ("day_of_month", I), ("day_of_quarter", I),
    ("day_of_year", I), ("week_of_month", I), ("week_of_year", I),
    ("week_of_year_iso", S), ("month_actual", I), ("month_name", S),
    ("month_name_abbreviated", S), ("quarter_actual", I), ("quarter_name", S),
    ("year_actual", I), ("first_day_of_week", DT), ("last_day_of_week", DT),
    ("first_day_of_month", DT), ("last_day_of_month", DT),
    ("first_day_of_quarter", DT), ("last_day_of_quarter", DT),
    ("first_day_of_year", DT), ("last_day_of_year", DT), ("mmyyyy", S),
    ("mmddyyyy", S), ("weekend_indr", B),
])

D_TIME = _schema([
    ("time_dim_id", I), ("time_of_day", S), ("hour", I), ("minute", SH),
    ("day_time_name", S), ("timezone", S),
])

D_DEVICE = DEVICE_REGISTER

D_WEATHER = _schema([
    ("weather_dim_id", I), ("temperature", D), ("wind_speed", D),
    ("weather_code", SH), ("weather_code_desc", S),
])

# Staged readings carry the poll's arrival order so that the refresh can run
# on staging alone.
STAGED_READINGS = _schema([
    ("poll_id", L), ("pos", I), ("nodeid", S), ("name", S), ("counter", I),
    ("time", L), ("iso_time", TS), ("ltr", DECIMAL), ("rtl", DECIMAL),
    ("temperature", DECIMAL), ("windspeed", DECIMAL), ("weather_code", SH),
    ("weather_desc", S), ("polled_at", TS), ("landed_at", TS),
])

# Staging as stored: records that could not be staged lie beside the readings, with their reason.
CHECKED_RECORDS = T.StructType(STAGED_READINGS.fields + [T.StructField("reject_reason", S, True)])

STAGING_COLUMNS = [
    "poll_id", "pos", "nodeid", "name", "counter", "time", "iso_time", "ltr",
    "rtl", "temperature", "windspeed", "weather_code", "weather_desc",
]

FACT_STAGE = _schema([
    ("poll_id", L), ("pos", I), ("device_dim_id", I), ("date_dim_id", I),
    ("time_dim_id", I), ("weather_dim_id", I), ("counter", I), ("ltr", DECIMAL),
    ("rtl", DECIMAL), ("landed_at", TS),
])

FACT_STAGE_COLUMNS = [
    "poll_id", "pos", "device_dim_id", "date_dim_id", "time_dim_id",
    "weather_dim_id", "counter", "ltr", "rtl",
]

FACT = _schema([
    ("device_dim_id", I), ("date_dim_id", I), ("time_dim_id", I),
    ("weather_dim_id", I), ("counter", I), ("ltr", I), ("rtl", I),
])

FACT_KEY = ["device_dim_id", "date_dim_id", "time_dim_id"]

HISTORY = _schema([
    ("id", L), ("poll_id", L), ("pos", I), ("polled_at", TS), ("nodeid", S),
    ("name", S), ("counter", I), ("time", L), ("iso_time", TS), ("ltr", DECIMAL),
    ("rtl", DECIMAL), ("temperature", DECIMAL), ("windspeed", DECIMAL),
    ("weather_code", SH), ("weather_desc", S),
])

# History as stored: partitioned by the poll date.
STORED_HISTORY = T.StructType(HISTORY.fields + [T.StructField("poll_date", DT, True)])

TABLE_COUNTS = _schema([("table_name", S), ("n_rows", L)])

# Lower bounds of the largest surrogate id per table, kept beside the tables.
KEY_MARKS = _schema([("table_name", S), ("last_id", L)])
