"""A small hand-written landing with every load rule in it.

All node ids, place names, times and weather values here are made up for the
tests. Dates are 2023-10-17 unless shown.
"""

import datetime as dt

from footfall import schemas
from footfall.sources.landing import Landing

DAY = dt.date(2023, 10, 17)


def ts(hms, day=DAY):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s)


# Made-up register: devices 5 and 6 share a position; device 7 shares device 1's name.
DEVICES = [
    (1, "AA00000000000001", "Seebrücke Nord", "wifi", 0, 47.01, 8.01),
    (2, "AA00000000000002", "Marktgasse", "wifi", 0, 47.02, 8.02),
    (3, "AA00000000000003", "Uferweg", "wifi", 0, 47.03, 8.03),
    (4, "AA00000000000004", "Kornplatz", "wifi", 0, 47.04, 8.04),
    (5, "AA00000000000005", "Torbogen Wifi", "wifi", 0, 47.05, 8.05),
    (6, "BB00000000000006", "Torbogen Radar", "radar", 1, 47.05, 8.05),
    (7, "AA00000000000007", "Seebrücke Nord", "wifi", 0, 47.07, 8.07),
    (8, "AA00000000000008", "Stiller Winkel", "wifi", 0, 47.08, 8.08),
]

CODES = [(0, "clear sky"), (3, "overcast")]

# poll_id, collector, polled_at, landed_at, sensor_status, weather_status
POLLS = [
    (101, "c1", ts("10:01:00"), ts("10:01:02"), 200, 200),
    (102, "c1", ts("10:13:00"), ts("10:13:01"), 200, 200),
    (103, "c1", ts("12:02:00"), ts("12:02:03"), 200, 200),
    (104, "c1", ts("12:14:00"), ts("12:14:01"), 200, 200),
    (100, "c2", ts("09:00:00"), ts("12:30:00"), 200, 200),   # polled first, landed late
    (105, "c1", ts("12:40:00"), ts("12:40:01"), 200, 503),   # weather call failed
    (106, "c1", ts("12:50:00"), ts("12:50:01"), 200, 200),   # lands twice
    (106, "c1", ts("12:50:00"), ts("12:50:01"), 200, 200),
    (107, "c1", ts("13:02:00"), ts("13:02:01"), 200, 200),   # empty data array
    (108, "c1", ts("13:14:00"), ts("13:14:01"), 503, 200),   # sensor call failed
]

# poll_id, temperature, windspeed, winddirection, weathercode, is_day, obs_time
WEATHER = [
    (101, "2.9", "5.0", "180", "3", "1", "2023-10-17T10:00"),
    (102, "2.9", "6.0", "180", "48", "1", "2023-10-17T10:00"),
    (103, "3", "5.0", "180", "3", "1", "2023-10-17T12:00"),
    (104, "2.90", "5", "180", "3", "1", "2023-10-17T12:00"),
    (100, "-1.0", "0.0", "90", "0", "1", "2023-10-17T09:00"),
    (106, "2.9", "5.0", "180", "3", "1", "2023-10-17T12:45"),
    (106, "2.9", "5.0", "180", "3", "1", "2023-10-17T12:45"),
    (107, "9.9", "9.9", "180", "0", "1", "2023-10-17T13:00"),
    (108, "8.8", "1.0", "180", "0", "1", "2023-10-17T13:00"),
]

N1, N2, N3, N4, N5, N6, N7 = (d[1] for d in DEVICES[:7])
T1000 = "1697536805"

# poll_id, pos, nodeid, name, counter, time, iso_time, ltr, rtl, extra
RECORDS = [
    (101, 0, N1, "Seebrücke Nord", "10", T1000, "2023-10-17 10:00:05", None, None, None),
    (101, 1, N6, "Torbogen Radar", "7", "1697536810", "2023-10-17 10:00:10", "2.5", "4.4", '{"fw": "1.2"}'),
    (101, 2, N1, "Seebrücke Nord", "99", " " + T1000, "2023-10-17 10:00:05", None, None, None),
    (101, 3, N2, None, "5", "1697536799", "2023-10-17 9:59:59", None, None, None),
    (101, 4, N2, "Marktgasse ", "6", "1697536799", "2023-10-17 09:59:59", None, None, None),
    (101, 5, N3, "Uferweg", "abc", "1697538600", "2023-10-17 10:30:00", None, None, None),
    (101, 6, N3, "Uferweg", "7.5", "1697538601", "2023-10-17 10:30:01", None, None, None),
    (102, 0, N1, "Seebrücke Nord", "11", T1000, "2023-10-17 10:00:05", None, None, None),
    (103, 0, N1, "Seebrücke Nord", "20", "1697544059", "2023-10-17 12:00:59", None, None, None),
    (103, 1, N2, "Marktgasse", " 30", "1697544060", "2023-10-17 12:01:00", None, None, None),
    (103, 2, N7, "Seebrücke Nord", "5", "1697544300", "2023-10-17 12:05:00", None, None, None),
    (104, 0, "UNKNOWN", "Irgendwo", "1", "1697544600", "2023-10-17 12:10:00", None, None, None),
    (104, 1, N3, "Uferweg", "1", "1735689600", "2025-01-01 00:00:00", None, None, None),
    (104, 2, N4, "Kornplatz", None, "1697544600", "2023-10-17 12:10:00", None, None, None),
    (104, 3, N5, "Torbogen Wifi", "8", "1697544605", "2023-10-17 12:10:05", None, None, None),
    (104, 4, N5, "Torbogen Wifi", "9", "1697544640", "2023-10-17 12:10:40", None, None, None),
    (104, 5, N2, "Marktgasse", "1", "0", "n/a", None, None, None),
    (104, 6, N4.lower(), "Kornplatz", "3", "1697544610", "2023-10-17 12:10:10", None, None, None),
    (100, 0, N3, "Uferweg", "50", "1697538602", "2023-10-17 10:30:02", None, None, None),
    (100, 1, N4, "Kornplatz", "1", "1697533140", "2023-10-17 08:59:00", None, None, None),
    (105, 0, N1, "Seebrücke Nord", "3", "1697547600", "2023-10-17 13:00:00", None, None, None),
    (106, 0, N6, "Torbogen Radar", "4", "1697547900", "2023-10-17 13:05:00", "-2.5", None, None),
    (106, 0, N6, "Torbogen Radar", "4", "1697547900", "2023-10-17 13:05:00", "-2.5", None, None),
]

EXPECTED_FACTS = [
    (1, 20231017, 1000, 1, 10, 0, 0),
    (6, 20231017, 1000, 1, 7, 3, 4),
    (2, 20231017, 959, 1, 6, 0, 0),
    (3, 20231017, 1030, 1, 8, 0, 0),
    (1, 20231017, 1200, 3, 20, 0, 0),
    (2, 20231017, 1201, 3, 30, 0, 0),
    (7, 20231017, 1205, 3, 5, 0, 0),
    (5, 20231017, 1210, 1, 8, 0, 0),
    (4, 20231017, 859, 4, 1, 0, 0),
    (6, 20231017, 1305, 1, 4, -3, 0),
]

EXPECTED_WEATHER = [
    (1, 2.9, 5.0, 3, "overcast"),
    (2, 2.9, 6.0, 48, "UNDEFINED WEATHER CODE"),
    (3, 3.0, 5.0, 3, "overcast"),
    (4, -1.0, 0.0, 0, "clear sky"),
]

EXPECTED_STAGING_REJECTS = [
    (101, 2, "duplicate_in_poll"),
    (101, 3, "missing_required"),
    (101, 5, "bad_number"),
    (104, 5, "bad_timestamp"),
    (105, 0, "no_weather"),
]

EXPECTED_FACT_REJECTS = [
    (104, 0, "unknown_device"),
    (104, 1, "date_out_of_range"),
    (104, 2, "null_counter"),
    (104, 6, "unknown_device"),
]

# (poll_id, pos) of history rows in id order.
EXPECTED_HISTORY_ORDER = [
    (101, 0), (101, 1), (101, 4), (101, 6), (102, 0), (103, 0), (103, 1), (103, 2),
    (104, 0), (104, 1), (104, 2), (104, 3), (104, 4), (104, 6), (100, 0), (100, 1), (106, 0),
]

EXPECTED_VISITORS = {
    "Seebrücke Nord": 35, "Marktgasse": 36, "Uferweg": 8, "Kornplatz": 1,
    "Torbogen Wifi": 8, "Torbogen Radar": 11,
}


def golden_landing(spark) -> Landing:
    return Landing(
        poll_log=spark.createDataFrame(POLLS, schemas.POLL_LOG),
        sensor_records=spark.createDataFrame(RECORDS, schemas.SENSOR_RECORDS),
        weather_responses=spark.createDataFrame(WEATHER, schemas.WEATHER_RESPONSES),
        device_register=spark.createDataFrame(DEVICES, schemas.DEVICE_REGISTER),
        weather_codes=spark.createDataFrame(CODES, schemas.WEATHER_CODES),
    )


def write_golden_landing(spark, path: str) -> None:
    landing = golden_landing(spark)
    for name in ("poll_log", "sensor_records", "weather_responses", "device_register", "weather_codes"):
        getattr(landing, name).coalesce(1).write.parquet(f"{path}/{name}.parquet")
