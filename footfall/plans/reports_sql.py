"""The load and the reports restated as plain SQL over the landed tables.

This is an independent statement of what the Spark plans compute, written for
a single-process SQL engine (DuckDB dialect) with the landed tables
registered as views under their own names. The test suite runs it on small
inputs and compares the Spark results with it; it is not used by the jobs.

`LOADED_STAR` is a WITH-list defining, in order: the staging outcome of every
delivered record (`checked`), the staged rows (`staged`), the weather
dimension (`d_weather`), the fact stage (`fact_stage`), the facts (`facts`),
the history (`history`) and the device dimension (`d_device`).
"""

NUMBER_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
INTEGER_TEXT = r"[+-]?[0-9]+"
READING_TIME = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

LOADED_STAR = f"""
WITH
polls AS (SELECT DISTINCT poll_id, collector, polled_at, landed_at, sensor_status, weather_status FROM poll_log),
wr AS (SELECT DISTINCT * FROM weather_responses),
sr AS (SELECT DISTINCT * FROM sensor_records),
ctx AS (
  SELECT poll_id, p.polled_at, p.landed_at, w.temperature, w.windspeed, w.weathercode,
         w.poll_id IS NOT NULL AS has_weather
  FROM polls p FULL JOIN wr w USING (poll_id)
),
enriched AS (
  SELECT r.poll_id, r.pos, r.nodeid, r.name, r.counter, r.time, r.iso_time,
         coalesce(r.ltr, '0') AS ltr, coalesce(r.rtl, '0') AS rtl,
         c.temperature, c.windspeed, c.weathercode,
         coalesce(wc.description, 'UNDEFINED WEATHER CODE') AS weather_desc,
         c.polled_at, c.landed_at, c.has_weather
  FROM sr r
  LEFT JOIN ctx c USING (poll_id)
  LEFT JOIN weather_codes wc
    ON wc.code = CASE WHEN regexp_full_match(trim(c.weathercode, ' '), '{INTEGER_TEXT}')
                      THEN TRY_CAST(trim(c.weathercode, ' ') AS INTEGER) END
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(iso_time, '{READING_TIME}')
         THEN try_strptime(iso_time, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(trim(time, ' '), '{INTEGER_TEXT}') THEN TRY_CAST(trim(time, ' ') AS BIGINT) END AS time_v,
    CASE WHEN regexp_full_match(trim(counter, ' '), '{NUMBER_TEXT}') THEN TRY_CAST(trim(counter, ' ') AS DECIMAL(38,18)) END AS counter_d,
    CASE WHEN regexp_full_match(trim(ltr, ' '), '{NUMBER_TEXT}') THEN TRY_CAST(trim(ltr, ' ') AS DECIMAL(38,18)) END AS ltr_d,
    CASE WHEN regexp_full_match(trim(rtl, ' '), '{NUMBER_TEXT}') THEN TRY_CAST(trim(rtl, ' ') AS DECIMAL(38,18)) END AS rtl_d,
    CASE WHEN regexp_full_match(trim(temperature, ' '), '{NUMBER_TEXT}') THEN TRY_CAST(trim(temperature, ' ') AS DECIMAL(38,18)) END AS temp_d,
    CASE WHEN regexp_full_match(trim(windspeed, ' '), '{NUMBER_TEXT}') THEN TRY_CAST(trim(windspeed, ' ') AS DECIMAL(38,18)) END AS wind_d,
    CASE WHEN regexp_full_match(trim(weathercode, ' '), '{INTEGER_TEXT}') THEN TRY_CAST(trim(weathercode, ' ') AS SMALLINT) END AS code_i
  FROM enriched
),
reasoned AS (
  SELECT *,
    CASE
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN time_v IS NULL
        OR (counter IS NOT NULL AND (counter_d IS NULL OR round(counter_d) NOT BETWEEN -2147483648 AND 2147483647))
        OR (ltr IS NOT NULL AND (ltr_d IS NULL OR round(ltr_d) NOT BETWEEN -2147483648 AND 2147483647))
        OR (rtl IS NOT NULL AND (rtl_d IS NULL OR round(rtl_d) NOT BETWEEN -2147483648 AND 2147483647))
        OR (temperature IS NOT NULL AND temp_d IS NULL)
        OR (windspeed IS NOT NULL AND wind_d IS NULL)
        OR (weathercode IS NOT NULL AND code_i IS NULL) THEN 'bad_number'
      WHEN nodeid IS NULL OR name IS NULL THEN 'missing_required'
      WHEN NOT coalesce(has_weather, false) OR temperature IS NULL OR windspeed IS NULL OR weathercode IS NULL
        THEN 'no_weather'
    END AS early_reason
  FROM typed
),
checked AS (
  SELECT *,
    coalesce(early_reason,
      CASE WHEN pos <> min(CASE WHEN early_reason IS NULL THEN pos END)
                       OVER (PARTITION BY poll_id, nodeid, time_v)
           THEN 'duplicate_in_poll' END) AS reject_reason
  FROM reasoned
),
staged AS (
  SELECT poll_id, pos, nodeid, name, CAST(round(counter_d) AS INTEGER) AS counter, time_v AS time,
         ts AS iso_time, ltr_d AS ltr, rtl_d AS rtl, temp_d AS temperature, wind_d AS windspeed,
         code_i AS weather_code, weather_desc, polled_at, landed_at
  FROM checked WHERE reject_reason IS NULL
),
members AS (
  SELECT CAST(temperature AS DOUBLE) AS temperature, CAST(windspeed AS DOUBLE) AS wind_speed,
         weather_code, weather_desc, landed_at, poll_id,
         row_number() OVER (PARTITION BY CAST(temperature AS DOUBLE), CAST(windspeed AS DOUBLE), weather_code
                            ORDER BY landed_at, poll_id) AS k
  FROM staged
),
d_weather AS (
  SELECT CAST(row_number() OVER (ORDER BY landed_at, poll_id) AS INTEGER) AS weather_dim_id,
         temperature, wind_speed, weather_code, weather_desc AS weather_code_desc
  FROM members WHERE k = 1
),
d_device AS (SELECT * FROM device_register),
fact_stage AS (
  SELECT s.poll_id, s.pos, d.device_dim_id,
         CASE WHEN CAST(s.iso_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
              THEN CAST(year(s.iso_time) * 10000 + month(s.iso_time) * 100 + day(s.iso_time) AS INTEGER) END AS date_dim_id,
         CAST(hour(s.iso_time) * 100 + minute(s.iso_time) AS INTEGER) AS time_dim_id,
         w.weather_dim_id, s.counter, s.ltr, s.rtl, s.landed_at
  FROM staged s
  LEFT JOIN d_device d ON d.device_node_id = s.nodeid
  LEFT JOIN d_weather w ON w.temperature = CAST(s.temperature AS DOUBLE)
                       AND w.wind_speed = CAST(s.windspeed AS DOUBLE)
                       AND w.weather_code = s.weather_code
),
fact_rejects AS (
  SELECT poll_id, pos,
         CASE WHEN device_dim_id IS NULL THEN 'unknown_device'
              WHEN date_dim_id IS NULL THEN 'date_out_of_range'
              WHEN counter IS NULL THEN 'null_counter' END AS reject_reason
  FROM fact_stage
  WHERE device_dim_id IS NULL OR date_dim_id IS NULL OR counter IS NULL
),
candidates AS (
  SELECT * FROM fact_stage
  WHERE device_dim_id IS NOT NULL AND date_dim_id IS NOT NULL AND counter IS NOT NULL
),
facts AS (
  SELECT device_dim_id, date_dim_id, time_dim_id, weather_dim_id, counter,
         CAST(round(ltr) AS INTEGER) AS ltr, CAST(round(rtl) AS INTEGER) AS rtl
  FROM (SELECT *, row_number() OVER (PARTITION BY device_dim_id, date_dim_id, time_dim_id
                                     ORDER BY landed_at, poll_id, pos) AS k
        FROM candidates)
  WHERE k = 1
),
history AS (
  SELECT row_number() OVER (ORDER BY landed_at, poll_id, pos) AS id, poll_id, pos, polled_at, nodeid, name,
         counter, time, iso_time, ltr, rtl, temperature, windspeed, weather_code, weather_desc
  FROM staged
)
"""

STAGING_REJECTS_SQL = LOADED_STAR + """
SELECT poll_id, pos, reject_reason FROM checked WHERE reject_reason IS NOT NULL
"""

FACT_REJECTS_SQL = LOADED_STAR + "SELECT poll_id, pos, reject_reason FROM fact_rejects"

LOADED_FACTS_SQL = LOADED_STAR + "SELECT * FROM facts"

WEATHER_DIMENSION_SQL = LOADED_STAR + "SELECT * FROM d_weather"

HISTORY_SQL = LOADED_STAR + "SELECT * FROM history"

COUNT_HISTORY_SQL = LOADED_STAR + "SELECT count(*) AS n_rows FROM history"

COUNT_FACTS_SQL = LOADED_STAR + "SELECT count(*) AS n_rows FROM facts"

PREVIEW_FACTS_SQL = LOADED_STAR + """
SELECT * FROM facts ORDER BY device_dim_id, date_dim_id, time_dim_id LIMIT 2
"""

PREVIEW_HISTORY_SQL = LOADED_STAR + "SELECT * FROM history ORDER BY id LIMIT 2"

DISTINCT_HISTORY_READINGS_SQL = LOADED_STAR + "SELECT DISTINCT nodeid, time FROM history"

TEMPERATURE_FREQUENCY_SQL = LOADED_STAR + """
SELECT temperature, count(weather_dim_id) AS n_members FROM d_weather
GROUP BY temperature ORDER BY n_members DESC, temperature
"""

COUNT_FACTS_ON_DATE_SQL = LOADED_STAR + """
SELECT count(*) AS n_rows FROM facts WHERE date_dim_id = 20231016
"""

READINGS_WITH_TEMPERATURE_SQL = LOADED_STAR + """
SELECT dd.device_name, f.date_dim_id, f.time_dim_id, f.weather_dim_id, w.temperature
FROM facts f JOIN d_weather w USING (weather_dim_id) JOIN d_device dd USING (device_dim_id)
WHERE f.date_dim_id = 20231017
"""

DEVICE_TEMPERATURE_TIMELINE_SQL = LOADED_STAR + """
SELECT DISTINCT f.time_dim_id, w.temperature
FROM facts f JOIN d_weather w USING (weather_dim_id) JOIN d_device dd USING (device_dim_id)
WHERE f.date_dim_id = 20231017
  AND dd.device_name = (SELECT device_name FROM d_device WHERE device_dim_id = 1)
"""

READINGS_PER_DEVICE_SQL = LOADED_STAR + """
SELECT dd.device_name, count(*) AS n_readings
FROM facts f JOIN d_weather w USING (weather_dim_id) JOIN d_device dd USING (device_dim_id)
WHERE f.date_dim_id = 20231016 GROUP BY dd.device_name
"""

VISITORS_PER_DEVICE_SQL = LOADED_STAR + """
SELECT dd.device_name, CAST(sum(f.counter) AS BIGINT) AS visitors
FROM facts f JOIN d_device dd USING (device_dim_id)
WHERE f.date_dim_id = 20231017 GROUP BY dd.device_name
"""

VISITORS_BELOW_TEMPERATURE_SQL = LOADED_STAR + """
SELECT dd.device_name, CAST(sum(f.counter) AS BIGINT) AS visitors
FROM facts f JOIN d_device dd USING (device_dim_id) JOIN d_weather w USING (weather_dim_id)
WHERE f.date_dim_id = 20231017 AND w.temperature < 3 GROUP BY dd.device_name
"""

READINGS_BELOW_TEMPERATURE_SQL = LOADED_STAR + """
SELECT dd.device_name, count(*) AS n_readings
FROM facts f JOIN d_device dd USING (device_dim_id) JOIN d_weather w USING (weather_dim_id)
WHERE f.date_dim_id = 20231017 AND w.temperature < 3 GROUP BY dd.device_name
"""

VISITORS_ON_WEEKDAY_SQL = LOADED_STAR + """
SELECT dd.device_name, CAST(sum(f.counter) AS BIGINT) AS visitors
FROM facts f JOIN d_device dd USING (device_dim_id)
WHERE f.date_dim_id = 20231017 AND dayname(DATE '2023-10-17') = 'Tuesday'
GROUP BY dd.device_name
"""

VISITORS_IN_TIME_RANGE_SQL = LOADED_STAR + """
SELECT dd.device_name, CAST(sum(f.counter) AS BIGINT) AS visitors
FROM facts f JOIN d_device dd USING (device_dim_id)
WHERE f.time_dim_id BETWEEN 1000 AND 1200 GROUP BY dd.device_name
"""

DAILY_VISITORS_BY_DEVICE_SQL = LOADED_STAR + """
SELECT dd.device_name, f.date_dim_id, CAST(sum(f.counter) AS BIGINT) AS visitors, count(*) AS n_readings
FROM facts f JOIN d_device dd USING (device_dim_id) GROUP BY dd.device_name, f.date_dim_id
"""

HOURLY_VISITORS_BY_DEVICE_SQL = LOADED_STAR + """
SELECT dd.device_name, f.date_dim_id, CAST(f.time_dim_id // 100 AS INTEGER) AS hour,
       CAST(sum(f.counter) AS BIGINT) AS visitors
FROM facts f JOIN d_device dd USING (device_dim_id) GROUP BY 1, 2, 3
"""

MONTHLY_VISITORS_BY_DEVICE_SQL = LOADED_STAR + """
SELECT dd.device_name, CAST(f.date_dim_id // 10000 AS INTEGER) AS year_actual,
       CAST((f.date_dim_id // 100) % 100 AS INTEGER) AS month_actual,
       CAST(sum(f.counter) AS BIGINT) AS visitors, count(*) AS n_readings
FROM facts f JOIN d_device dd USING (device_dim_id) GROUP BY 1, 2, 3
"""

WEEKEND_WEEKDAY_VISITORS_SQL = LOADED_STAR + """
SELECT dd.device_name,
       isodow(make_date(f.date_dim_id // 10000, (f.date_dim_id // 100) % 100, f.date_dim_id % 100)) >= 6
         AS weekend_indr,
       CAST(sum(f.counter) AS BIGINT) AS visitors, count(DISTINCT f.date_dim_id) AS n_days
FROM facts f JOIN d_device dd USING (device_dim_id) GROUP BY 1, 2
"""

DIRECTION_BALANCE_BY_DEVICE_SQL = LOADED_STAR + """
SELECT dd.device_name, f.date_dim_id, CAST(sum(f.ltr) AS BIGINT) AS ltr_total,
       CAST(sum(f.rtl) AS BIGINT) AS rtl_total, CAST(sum(f.ltr) - sum(f.rtl) AS BIGINT) AS net_flow
FROM facts f JOIN d_device dd USING (device_dim_id) GROUP BY 1, 2
"""

DEVICE_DAILY_COVERAGE_SQL = LOADED_STAR + """
SELECT device_dim_id, date_dim_id, count(*) AS n_minutes, CAST(count(*) AS DOUBLE) / 1440 AS coverage
FROM facts GROUP BY 1, 2
"""

SILENT_DEVICES_SQL = LOADED_STAR + """
SELECT device_dim_id, device_node_id, device_name FROM d_device
WHERE device_dim_id NOT IN (SELECT device_dim_id FROM facts)
"""
