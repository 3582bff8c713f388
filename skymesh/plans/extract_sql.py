"""Reference SQL (DuckDB dialect) for the extract, quality, run-log and analysis jobs."""

from skymesh.plans.geo_sql import MASTER_CTE
from skymesh.plans.ingest_sql import (AIR_QUALITY_FORECAST_LOAD_SQL, AIR_QUALITY_HISTORY_LOAD_SQL,
                                      AIR_QUALITY_VARIABLES, EXTRACT_COLUMNS, NAN_TO_NULL_COLUMNS,
                                      WEATHER_FORECAST_LOAD_SQL, WEATHER_HISTORY_LOAD_SQL,
                                      local_date, load_sql)

_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in
                   ("inserted_at", "insertion_id", "src_lat", "src_lon")
                   + AIR_QUALITY_VARIABLES + ("pipeline_run_id",))

LATEST_CTE = f"""scanned AS (SELECT {EXTRACT_COLUMNS} FROM aq_extracts),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id, valid_time, data_type
                                 ORDER BY {_ORDER}) AS rn
    FROM scanned) WHERE rn = 1)"""

_NAN_NULL = ", ".join(
    f"CASE WHEN isnan({n}) THEN NULL ELSE {n} END AS {n}" for n in AIR_QUALITY_VARIABLES)

OBSERVED_CTE = f"""{LATEST_CTE},
observed AS (
  SELECT cell_id, src_lat, src_lon, valid_time, {_NAN_NULL},
         data_type, pipeline_run_id, insertion_id, inserted_at
  FROM latest WHERE data_type = 'historical')"""

LATEST_PER_KEY_SQL = f"""WITH {LATEST_CTE}
SELECT * FROM latest"""

ROWS_BY_DATA_TYPE_SQL = f"""WITH {LATEST_CTE}
SELECT data_type, count(*) AS n_rows FROM latest GROUP BY data_type"""

TABLE_ROW_COUNT_SQL = f"""WITH {LATEST_CTE}, {MASTER_CTE}
SELECT (SELECT count(*) FROM latest) AS fact_rows, (SELECT count(*) FROM master) AS dimension_rows"""

TRAILING_WINDOW_SQL = f"""SELECT {EXTRACT_COLUMNS} FROM aq_extracts
WHERE {local_date('time')} BETWEEN DATE '2024-01-13' AND DATE '2024-01-15'"""

FORECAST_HORIZON_SQL = f"""SELECT {EXTRACT_COLUMNS} FROM aq_extracts
WHERE data_type = 'forecast'
  AND {local_date('time')} BETWEEN DATE '2024-06-20' AND DATE '2024-06-26'"""

LOCAL_TIME_SQL = """SELECT cell_id, time AS valid_time, data_type,
       CAST((time AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS TIMESTAMP) AS local_time,
       CAST((time AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS local_date
FROM aq_extracts"""


def _broken(rules) -> str:
    parts = []
    for name, lo, hi in rules:
        cond = []
        if lo is not None:
            cond.append(f"{name} < {lo}")
        if hi is not None:
            cond.append(f"{name} > {hi}")
        parts.append(f"CASE WHEN {' OR '.join(cond)} THEN '{name}' END")
    return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"


AIR_RULES = (("src_lat", 6, 38), ("src_lon", 67, 98), ("pm2_5", 0, None), ("pm10", 0, None),
             ("us_aqi", 0, None), ("ozone", 0, None))
WEATHER_RULES = (("src_lat", 6, 38), ("src_lon", 67, 98), ("relative_humidity_2m", 0, 100),
                 ("cloud_cover", 0, 100), ("wind_direction_10m", 0, 360),
                 ("precipitation", 0, None), ("wind_speed_10m", 0, None))

CHECK_RANGES_SQL = f"""WITH rows AS (SELECT {NAN_TO_NULL_COLUMNS} FROM aq_extracts),
tagged AS (SELECT cell_id, valid_time, data_type, inserted_at, {_broken(AIR_RULES)} AS rules
           FROM rows)
SELECT * FROM tagged WHERE len(rules) > 0"""


def _check_ranges_weather_sql() -> str:
    from skymesh.plans.ingest_sql import flatten_cte
    return f"""WITH {flatten_cte('weather')},
tagged AS (SELECT cell_id, valid_time, data_type, {_broken(WEATHER_RULES)} AS rules FROM flat)
SELECT * FROM tagged WHERE len(rules) > 0"""


CHECK_RANGES_WEATHER_SQL = _check_ranges_weather_sql()

CHECK_NOT_NULL_SQL = """WITH rows AS (SELECT * FROM aq_extracts)
SELECT 'cell_id' AS column_name, count_if(cell_id IS NULL) AS null_rows FROM rows
UNION ALL SELECT 'valid_time', count_if(time IS NULL) FROM rows
UNION ALL SELECT 'data_type', count_if(data_type IS NULL) FROM rows
UNION ALL SELECT 'src_lat', count_if(src_lat IS NULL OR isnan(src_lat)) FROM rows
UNION ALL SELECT 'src_lon', count_if(src_lon IS NULL OR isnan(src_lon)) FROM rows
UNION ALL SELECT 'pipeline_run_id', count_if(pipeline_run_id IS NULL) FROM rows
UNION ALL SELECT 'inserted_at', count_if(inserted_at IS NULL) FROM rows"""

CHECK_DATA_TYPE_SQL = """SELECT data_type, count(*) AS bad_rows FROM aq_extracts
WHERE data_type IS NOT NULL AND data_type NOT IN ('historical', 'forecast') GROUP BY data_type"""

CHECK_PRIMARY_KEY_SQL = """SELECT cell_id, time AS valid_time, data_type, count(*) AS n_rows
FROM aq_extracts
WHERE cell_id IS NOT NULL AND time IS NOT NULL AND data_type IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = f"""WITH {MASTER_CTE}
SELECT cell_id, count(*) AS n_rows FROM aq_extracts
WHERE cell_id NOT IN (SELECT cell_id FROM master) GROUP BY cell_id"""

REVISION_COUNTS_SQL = """WITH per_key AS (
  SELECT cell_id, time, data_type, count(DISTINCT inserted_at) AS deliveries FROM aq_extracts
  WHERE cell_id IS NOT NULL AND time IS NOT NULL AND data_type IS NOT NULL GROUP BY ALL)
SELECT cell_id, data_type, count(*) AS n_keys, count_if(deliveries >= 2) AS revised_keys,
       max(deliveries) AS max_deliveries
FROM per_key GROUP BY ALL"""

RECENT_RUNS_SQL = """SELECT * FROM run_log ORDER BY run_id DESC LIMIT 5"""

RUN_OUTCOMES_SQL = """SELECT source, phase, count(*) AS entries,
       count_if(status = 'skipped') AS skipped, CAST(sum(rows_written) AS BIGINT) AS rows_written,
       arg_max(error, (started_at, run_id)) FILTER (WHERE status = 'skipped') AS last_error
FROM run_log GROUP BY ALL"""

PENDING_PARTITIONS_SQL = """WITH months AS (
  SELECT CAST(m AS DATE) AS chunk_start,
         CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS chunk_end
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
planned AS (
  SELECT s.source, greatest(m.chunk_start, s.first_day) AS chunk_start, m.chunk_end
  FROM months m, (VALUES ('weather', DATE '1940-01-01'), ('air_quality', DATE '2022-08-01'))
       s(source, first_day)
  WHERE m.chunk_end >= s.first_day),
done AS (
  SELECT source, window_start, window_end FROM run_log
  WHERE command = 'historical' AND status = 'success' AND phase = 'historical')
SELECT p.* FROM planned p
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.source = p.source
                  AND d.window_start = p.chunk_start AND d.window_end = p.chunk_end)"""

CROSS_SOURCE_JOIN_SQL = f"""WITH
w AS (SELECT * FROM ({WEATHER_HISTORY_LOAD_SQL})
      UNION ALL SELECT * FROM ({WEATHER_FORECAST_LOAD_SQL})),
a AS (SELECT * FROM ({AIR_QUALITY_HISTORY_LOAD_SQL})
      UNION ALL SELECT * FROM ({AIR_QUALITY_FORECAST_LOAD_SQL}))
SELECT w.cell_id, w.valid_time, w.data_type, w.temperature_2m, w.relative_humidity_2m,
       w.wind_speed_10m, a.pm2_5, a.pm10, a.us_aqi
FROM w JOIN a ON w.cell_id = a.cell_id AND w.valid_time = a.valid_time
             AND w.data_type = a.data_type"""

DISTRICT_DAILY_AIR_QUALITY_SQL = f"""WITH {OBSERVED_CTE}, {MASTER_CTE}
SELECT m.state, m.district, {local_date('o.valid_time')} AS local_date, count(*) AS n_hours,
       avg(CAST(o.pm2_5 AS DOUBLE)) AS mean_pm2_5, max(o.us_aqi) AS max_us_aqi
FROM observed o JOIN master m USING (cell_id) WHERE m.district IS NOT NULL GROUP BY ALL"""

FORECAST_VS_OBSERVED_AIR_SQL = f"""WITH {LATEST_CTE},
f AS (SELECT cell_id, valid_time, CAST(pm2_5 AS DOUBLE) AS v FROM latest
      WHERE data_type = 'forecast' AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5)),
o AS (SELECT cell_id, valid_time, CAST(pm2_5 AS DOUBLE) AS v FROM latest
      WHERE data_type = 'historical' AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5))
SELECT f.cell_id, count(*) AS n_pairs, avg(f.v - o.v) AS bias, avg(abs(f.v - o.v)) AS mae
FROM f JOIN o USING (cell_id, valid_time) GROUP BY f.cell_id"""

AQI_EXCEEDANCE_HOURS_SQL = f"""WITH {OBSERVED_CTE}
SELECT cell_id, CAST(date_trunc('month', {local_date('valid_time')}) AS DATE) AS month,
       count(*) AS hours, count_if(us_aqi > 150) AS exceed_hours
FROM observed GROUP BY ALL"""

STATE_FORECAST_TEMPERATURE_SQL = f"""WITH {MASTER_CTE},
chosen AS (SELECT state FROM master WHERE state IS NOT NULL GROUP BY state
           ORDER BY count(*) DESC, state LIMIT 1),
f AS ({WEATHER_FORECAST_LOAD_SQL})
SELECT f.cell_id, f.valid_time, m.district, f.temperature_2m
FROM f JOIN master m USING (cell_id) WHERE m.state = (SELECT state FROM chosen)"""

LOCATION_SAMPLE_SQL = f"""WITH {LATEST_CTE}, {MASTER_CTE}
SELECT l.cell_id, l.valid_time, l.data_type, m.district, m.pincode, l.pm2_5, l.us_aqi
FROM latest l JOIN master m USING (cell_id)
WHERE m.state = (SELECT min(state) FROM master)
ORDER BY l.cell_id, l.valid_time, l.data_type LIMIT 10"""

FACTS_BY_LOCATION_SQL = f"""WITH {LATEST_CTE}, {MASTER_CTE}
SELECT l.cell_id, l.valid_time, l.data_type, m.state, m.district, m.pincode,
       l.pm2_5, l.pm10, l.us_aqi
FROM latest l JOIN master m USING (cell_id)
WHERE m.state = (SELECT min(state) FROM master) AND l.data_type = 'historical'"""


def _n_values(source: str) -> str:
    from skymesh.plans.ingest_sql import VARIABLES
    return " + ".join(f"CAST({v} IS NOT NULL AS INTEGER)" for v in VARIABLES[source])


def _extract_rows(source: str, load: str) -> str:
    return (f"SELECT '{source}' AS source, cell_id, valid_time, data_type, inserted_at, "
            f"CAST({_n_values(source)} AS INTEGER) AS n_values FROM ({load})")


DAILY_EXTRACT_SQL = (
    _extract_rows("weather", load_sql("weather", "historical", "2024-06-13", "2024-06-15"))
    + "\nUNION ALL\n"
    + _extract_rows("air_quality", load_sql("air_quality", "historical", "2024-06-13",
                                            "2024-06-15")))

FORECAST_EXTRACT_SQL = (_extract_rows("weather", WEATHER_FORECAST_LOAD_SQL) + "\nUNION ALL\n"
                        + _extract_rows("air_quality", AIR_QUALITY_FORECAST_LOAD_SQL))


def _batch_outcome(name: str, source: str, phase: str, start: str, end: str | None,
                   rules) -> str:
    nulls = " OR ".join(["cell_id IS NULL", "valid_time IS NULL", "data_type IS NULL",
                         "src_lat IS NULL OR isnan(src_lat)", "src_lon IS NULL OR isnan(src_lon)",
                         "pipeline_run_id IS NULL", "inserted_at IS NULL"])
    bad_type = "data_type IS NOT NULL AND data_type NOT IN ('historical', 'forecast')"
    end_sql = f"DATE '{end}'" if end else "CAST(NULL AS DATE)"
    return f"""SELECT '{source}' AS source, '{phase}' AS phase, DATE '{start}' AS window_start,
       {end_sql} AS window_end, n,
       (broken + missing + bad_types > 0
        OR (SELECT count(*) FROM (SELECT 1 FROM {name}
                                 GROUP BY cell_id, valid_time, data_type HAVING count(*) > 1)) > 0
        OR (SELECT count(*) FROM {name} WHERE cell_id NOT IN (SELECT cell_id FROM master)) > 0)
       AS bad
FROM (SELECT count(*) AS n, count_if(len({_broken(rules)}) > 0) AS broken,
             count_if({nulls}) AS missing, count_if({bad_type}) AS bad_types FROM {name})"""


def _combined_sql() -> str:
    parts = [("wh", "weather", "historical", "2024-06-13", "2024-06-15", WEATHER_RULES),
             ("ah", "air_quality", "historical", "2024-06-13", "2024-06-15", AIR_RULES),
             ("wf", "weather", "forecast", "2024-06-20", None, WEATHER_RULES),
             ("af", "air_quality", "forecast", "2024-06-20", None, AIR_RULES)]
    loads = ",\n".join(
        f"{n} AS (SELECT * FROM ({load_sql(s, p, a, b or '2024-06-26', None if b else '2024-06-20 18:30:00+00')}))"
        for n, s, p, a, b, _ in parts)
    outcomes = "\nUNION ALL\n".join(_batch_outcome(n, s, p, a, b, r) for n, s, p, a, b, r in parts)
    return f"""WITH {MASTER_CTE},
{loads},
outcomes AS ({outcomes})
SELECT source, phase, window_start, window_end,
       CAST(CASE WHEN n > 0 AND NOT bad THEN n ELSE 0 END AS BIGINT) AS rows_written,
       CASE WHEN n = 0 THEN 'skipped' WHEN bad THEN 'failed' ELSE 'success' END AS status
FROM outcomes"""


COMBINED_LOAD_SQL = _combined_sql()


def _historical_extract_sql() -> str:
    """2024 in two-month chunks per source, clipped to each source's first day,
    minus chunks the run log records, with the rows of each chunk."""
    loads = "\nUNION ALL\n".join(
        f"SELECT '{s}' AS source, {local_date('valid_time')} AS d FROM ("
        f"{load_sql(s, 'historical', '2024-01-01', '2024-12-31')})"
        for s in ("weather", "air_quality"))
    return f"""WITH rows AS ({loads}),
months AS (
  SELECT CAST(m AS DATE) AS chunk_start,
         CAST(m + INTERVAL 2 MONTH - INTERVAL 1 DAY AS DATE) AS chunk_end
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 2 MONTH) t(m)),
planned AS (
  SELECT s.source, greatest(m.chunk_start, s.first_day) AS chunk_start, m.chunk_end
  FROM months m, (VALUES ('weather', DATE '1940-01-01'), ('air_quality', DATE '2022-08-01'))
       s(source, first_day)
  WHERE m.chunk_end >= s.first_day),
pending AS (
  SELECT p.* FROM planned p WHERE NOT EXISTS (
    SELECT 1 FROM run_log d WHERE d.command = 'historical' AND d.status = 'success'
      AND d.phase = 'historical' AND d.source = p.source
      AND d.window_start = p.chunk_start AND d.window_end = p.chunk_end))
SELECT p.source, p.chunk_start, p.chunk_end,
       (SELECT count(*) FROM rows r WHERE r.source = p.source
          AND r.d BETWEEN p.chunk_start AND p.chunk_end) AS rows
FROM pending p"""


HISTORICAL_EXTRACT_SQL = _historical_extract_sql()


def _parquet_backfill_sql() -> str:
    from skymesh.plans.geo_sql import CELL_BATCHES_SQL
    return f"""WITH batches AS ({CELL_BATCHES_SQL}),
rows AS (SELECT cell_id FROM ({load_sql('weather', 'historical', '2024-01-01', '2024-12-31')}))
SELECT batch_id, CAST(count(*) AS INTEGER) AS n_cells,
       CAST(sum((SELECT count(*) FROM rows r WHERE r.cell_id = b.cell_id)) AS BIGINT) AS rows
FROM batches b GROUP BY batch_id"""


PARQUET_BACKFILL_SQL = _parquet_backfill_sql()


def _stream_sql() -> str:
    from skymesh.plans.geo_sql import EDGES_CTE, OUTLINE_CTE, grid_cte, mask_cte
    from skymesh.plans.ingest_sql import flatten_cte
    cols = ", ".join(AIR_QUALITY_VARIABLES)
    return f"""WITH {EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()},
{flatten_cte('air_quality', "data_type IN ('historical', 'forecast')")},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cell_id, valid_time, data_type
                               ORDER BY landed_at DESC, start_s DESC) AS rn
  FROM flat WHERE cell_id IN (SELECT cell_id FROM mask))
SELECT cell_id, src_lat, src_lon, valid_time, {cols}, data_type,
       'air_quality-grid' AS pipeline_run_id, 'landed-' || CAST(epoch_us(landed_at) AS VARCHAR)
       AS insertion_id, landed_at AS inserted_at
FROM ranked WHERE rn = 1"""


INCREMENTAL_UPSERT_STREAM_SQL = _stream_sql()

WEATHER_DAILY_SUMMARY_SQL = f"""WITH {MASTER_CTE},
w AS (SELECT * FROM ({WEATHER_HISTORY_LOAD_SQL}))
SELECT m.state, m.district, {local_date('w.valid_time')} AS local_date, count(*) AS n_hours,
       min(w.temperature_2m) AS min_temperature_2m, max(w.temperature_2m) AS max_temperature_2m,
       avg(CAST(w.temperature_2m AS DOUBLE)) AS mean_temperature_2m,
       sum(CAST(w.precipitation AS DOUBLE)) AS total_precipitation
FROM w JOIN master m USING (cell_id) WHERE m.district IS NOT NULL GROUP BY ALL"""
