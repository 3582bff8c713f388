"""Reference SQL (DuckDB dialect) for the audits and the traces along the wind."""

from skymesh.plans.extract_sql import LATEST_CTE, OBSERVED_CTE
from skymesh.plans.geo_sql import REGION_MASK_SQL
from skymesh.plans.ingest_sql import (AIR_QUALITY_VARIABLES, WEATHER_VARIABLES, flatten_cte, load_sql,
                                      local_date)

YEAR = ("2024-01-01", "2024-12-31")
OBSERVED_WEATHER_SQL = load_sql("weather", "historical", *YEAR)

# Every expected hour is listed; neighbouring missing ones share the difference of hour and rank.
HISTORY_GAPS_SQL = f"""WITH mask AS ({REGION_MASK_SQL}),
facts AS (
  SELECT 'weather' AS source, cell_id, valid_time FROM ({OBSERVED_WEATHER_SQL})
  UNION ALL SELECT 'air_quality', cell_id, valid_time FROM ({load_sql("air_quality", "historical", *YEAR)})),
expected AS (
  SELECT source, cell_id, k, TIMESTAMPTZ '2023-12-31 18:30:00+00' + to_hours(CAST(k AS INTEGER)) AS valid_time
  FROM mask, (VALUES ('weather'), ('air_quality')) s(source), range(8784) t(k)),
missing AS (
  SELECT *, k - row_number() OVER (PARTITION BY source, cell_id ORDER BY k) AS run
  FROM expected ANTI JOIN facts USING (source, cell_id, valid_time))
SELECT source, cell_id, min(valid_time) AS gap_start, max(valid_time) AS gap_end, count(*) AS hours
FROM missing GROUP BY source, cell_id, run"""

# Pollutant, whether its worst eight hours count, and the levels for index 50, 100, 200, 300 and 400.
POLLUTANTS = (
    ("pm10", False, (50, 100, 250, 350, 430)),
    ("pm2_5", False, (30, 60, 90, 120, 250)),
    ("nitrogen_dioxide", False, (40, 80, 180, 280, 400)),
    ("sulphur_dioxide", False, (40, 80, 380, 800, 1600)),
    ("ozone", True, (50, 100, 168, 208, 748)),
    ("carbon_monoxide", True, (1000, 2000, 10000, 17000, 34000)),
)


def _levels_sql() -> str:
    rows = []
    for place, (name, eight_hours, (a, b, c, d, e)) in enumerate(POLLUTANTS):
        value = f"CASE WHEN {name} >= 0 THEN CAST({name} AS DOUBLE) END"
        rows.append(f"SELECT cell_id, valid_time, {place} AS place, '{name}' AS name, {eight_hours} AS worst, "
                    f"{a} AS a, {b} AS b, {c} AS c, {d} AS d, {e} AS e, {value} AS v FROM observed")
    return " UNION ALL ".join(rows)


NATIONAL_AQI_DAILY_SQL = f"""WITH {OBSERVED_CTE},
measured AS ({_levels_sql()}),
smoothed AS (
  SELECT m.*, {local_date('m.valid_time')} AS local_date, CASE WHEN m.worst THEN (
           SELECT avg(p.v) FROM measured p
           WHERE p.cell_id = m.cell_id AND p.name = m.name AND p.valid_time <= m.valid_time
             AND p.valid_time > m.valid_time - INTERVAL 8 HOUR) END AS v8
  FROM measured m),
levels AS (
  SELECT cell_id, local_date, place, name, worst, a, b, c, d, e,
         CASE WHEN worst THEN max(v8) ELSE avg(v) END AS x
  FROM smoothed GROUP BY cell_id, local_date, place, name, worst, a, b, c, d, e HAVING count(v) >= 16),
indices AS (
  SELECT *, CASE WHEN x <= a THEN 50 * x / a WHEN x <= b THEN 50 + 50 * (x - a) / (b - a)
                 WHEN x <= c THEN 100 + 100 * (x - b) / (c - b) WHEN x <= d THEN 200 + 100 * (x - c) / (d - c)
                 ELSE least(300 + 100 * (x - d) / (e - d), 500) END AS i
  FROM levels)
SELECT cell_id, local_date, max(i) AS aqi, first(name ORDER BY i DESC, place) AS main_pollutant,
       CAST(count(*) AS INTEGER) AS n_pollutants
FROM indices GROUP BY cell_id, local_date HAVING count(*) >= 3 AND bool_or(name IN ('pm10', 'pm2_5'))"""

COMPARED_VARIABLES = tuple(v for v in WEATHER_VARIABLES if v not in (
    "weather_code", "is_day", "wind_direction_10m", "wind_direction_100m"))

FORECAST_SKILL_SQL = f"""WITH weather_responses AS (SELECT DISTINCT * FROM main.weather_responses),
{flatten_cte('weather', "data_type = 'forecast'")},
observed AS ({OBSERVED_WEATHER_SQL}),
misses AS (
  SELECT {local_date('f.valid_time')} - {local_date('to_timestamp(f.start_s)')} AS lead_day, unnest([
    {", ".join(f"{{'variable': '{v}', 'd': CAST(f.{v} AS DOUBLE) - o.{v}}}" for v in COMPARED_VARIABLES)}]) AS m
  FROM flat f JOIN observed o USING (cell_id, valid_time))
SELECT m.variable AS variable, CAST(lead_day AS INTEGER) AS lead_day, count(*) AS n_pairs, avg(m.d) AS bias,
       avg(abs(m.d)) AS mae, sqrt(avg(m.d * m.d)) AS rmse
FROM misses WHERE m.d IS NOT NULL GROUP BY ALL"""

RUN_RECONCILIATION_SQL = """WITH logged AS (
  SELECT insertion_id, phase AS data_type, CAST(sum(rows_written) AS BIGINT) AS logged_rows
  FROM run_log WHERE source = 'air_quality' GROUP BY ALL),
stored AS (
  SELECT insertion_id, data_type, count(*) AS stored_rows, count(DISTINCT (cell_id, time)) AS stored_keys
  FROM aq_extracts GROUP BY ALL)
SELECT insertion_id, data_type, logged_rows, coalesce(stored_rows, 0) AS stored_rows,
       coalesce(stored_keys, 0) AS stored_keys
FROM logged FULL JOIN stored USING (insertion_id, data_type)"""

_VALUES = ", ".join(AIR_QUALITY_VARIABLES)

FACT_VERSIONS_SQL = f"""WITH {LATEST_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cell_id, valid_time, data_type, inserted_at
    ORDER BY insertion_id DESC NULLS LAST, src_lat DESC NULLS LAST, src_lon DESC NULLS LAST,
             {", ".join(f"{v} DESC NULLS LAST" for v in AIR_QUALITY_VARIABLES)}, pipeline_run_id DESC NULLS LAST) AS rn
  FROM scanned WHERE inserted_at IS NOT NULL),
deliveries AS (
  SELECT cell_id, valid_time, data_type, inserted_at, insertion_id,
         {", ".join(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {v}" for v in AIR_QUALITY_VARIABLES)}
  FROM ranked WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1
                  AND {" AND ".join(f"{v} IS NOT DISTINCT FROM lag({v}) OVER w" for v in AIR_QUALITY_VARIABLES)}
            THEN 0 ELSE 1 END AS starts
  FROM deliveries WINDOW w AS (PARTITION BY cell_id, valid_time, data_type ORDER BY inserted_at)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY cell_id, valid_time, data_type ORDER BY inserted_at) AS version
  FROM marked),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY cell_id, valid_time, data_type, version) AS deliveries FROM numbered)
SELECT cell_id, valid_time, data_type, inserted_at AS current_from,
       lead(inserted_at) OVER (PARTITION BY cell_id, valid_time, data_type ORDER BY inserted_at) AS current_to,
       insertion_id, deliveries, {_VALUES}
FROM counted WHERE starts = 1"""

QUOTA_USAGE_SQL = """WITH sizes AS (
  SELECT source, count(DISTINCT position) AS v FROM variable_catalog GROUP BY source),
landed AS (
  SELECT 'weather' AS source, * FROM (SELECT DISTINCT * FROM weather_responses)
  UNION ALL SELECT 'air_quality', * FROM (SELECT DISTINCT * FROM air_responses)),
requests AS (
  SELECT CASE WHEN source = 'air_quality' THEN source WHEN data_type = 'historical' THEN 'archive'
              WHEN data_type = 'forecast' THEN 'forecast' END AS host,
         landed_at, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS usage_date,
         greatest(v / 14, 1) * greatest((end_s - start_s) / 86400 / 14, 1) AS cost
  FROM landed JOIN sizes USING (source)),
peaks AS (
  SELECT t.host, t.usage_date, t.landed_at, sum(r.cost) AS in_hour,
         sum(r.cost) FILTER (WHERE r.landed_at > t.landed_at - INTERVAL 60 SECOND) AS in_minute
  FROM (SELECT DISTINCT host, usage_date, landed_at FROM requests) t JOIN requests r
    ON r.host = t.host AND r.landed_at <= t.landed_at AND r.landed_at > t.landed_at - INTERVAL 3600 SECOND
  GROUP BY ALL),
worst AS (
  SELECT host, usage_date, max(in_minute) AS peak_minute, max(in_hour) AS peak_hour FROM peaks GROUP BY ALL),
days AS (SELECT host, usage_date, sum(cost) AS calls FROM requests WHERE host IS NOT NULL GROUP BY ALL),
months AS (
  SELECT d.*, (SELECT sum(e.calls) FROM days e
               WHERE e.host = d.host AND e.usage_date BETWEEN date_trunc('month', d.usage_date) AND d.usage_date
              ) AS month_calls
  FROM days d)
SELECT host, usage_date, calls, peak_minute, peak_hour, month_calls,
       peak_minute > 600 OR peak_hour > 5000 OR calls > 10000 OR month_calls > 300000 AS exceeded
FROM months JOIN worst USING (host, usage_date)"""

_ROW, _COLUMN = "floor((lat - 6.5) / 0.5 + 0.5)", "floor((lon - 68.0) / 0.5 + 0.5)"
_NEAREST = (f"CASE WHEN {_ROW} BETWEEN 0 AND 62 AND {_COLUMN} BETWEEN 0 AND 59 "
            f"THEN CAST({_ROW} * 60 + {_COLUMN} AS INTEGER) END")

AIR_ORIGIN_SQL = f"""WITH RECURSIVE {OBSERVED_CTE},
winds AS MATERIALIZED (
  SELECT cell_id, valid_time, CAST(wind_speed_100m AS DOUBLE) AS s, radians(CAST(wind_direction_100m AS DOUBLE)) AS d
  FROM ({OBSERVED_WEATHER_SQL}) WHERE wind_speed_100m IS NOT NULL AND wind_direction_100m IS NOT NULL),
trace AS (
  SELECT cell_id, valid_time, us_aqi, 0 AS back, 6.5::DOUBLE + cell_id // 60 * 0.5::DOUBLE AS lat,
         68::DOUBLE + cell_id % 60 * 0.5::DOUBLE AS lon
  FROM observed WHERE us_aqi > 150 AND cell_id BETWEEN 0 AND 3779
  UNION ALL
  SELECT t.cell_id, t.valid_time, us_aqi, back + 1, lat + s * cos(d) / 111.2::DOUBLE,
         lon + s * sin(d) / (111.2::DOUBLE * cos(radians(lat)))
  FROM trace t JOIN winds w ON w.cell_id = {_NEAREST} AND w.valid_time = t.valid_time - to_hours(back)
  WHERE back < 24)
SELECT cell_id, valid_time, us_aqi, back AS hours_back, lat AS origin_lat, lon AS origin_lon,
       {_NEAREST} AS origin_cell_id
FROM trace QUALIFY row_number() OVER (PARTITION BY cell_id, valid_time ORDER BY back DESC) = 1"""
