"""Reference SQL (DuckDB dialect) for the flattening and load jobs."""

from skymesh.plans.geo_sql import EDGES_CTE, OUTLINE_CTE, grid_cte, mask_cte

# Hourly variables of each source in catalog order (position 0 first).
WEATHER_VARIABLES = (
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature",
    "wet_bulb_temperature_2m", "pressure_msl", "surface_pressure", "precipitation", "rain",
    "showers", "snowfall", "snow_depth", "weather_code", "cloud_cover", "cloud_cover_low",
    "cloud_cover_mid", "cloud_cover_high", "et0_fao_evapotranspiration",
    "vapour_pressure_deficit", "total_column_integrated_water_vapour", "boundary_layer_height",
    "wind_speed_10m", "wind_speed_100m", "wind_direction_10m", "wind_direction_100m",
    "wind_gusts_10m", "soil_temperature_0_to_7cm", "soil_temperature_7_to_28cm",
    "soil_temperature_28_to_100cm", "soil_temperature_100_to_255cm", "soil_moisture_0_to_7cm",
    "soil_moisture_7_to_28cm", "soil_moisture_28_to_100cm", "soil_moisture_100_to_255cm",
    "shortwave_radiation", "direct_radiation", "diffuse_radiation", "direct_normal_irradiance",
    "terrestrial_radiation", "shortwave_radiation_instant", "direct_radiation_instant",
    "diffuse_radiation_instant", "direct_normal_irradiance_instant",
    "terrestrial_radiation_instant", "is_day", "sunshine_duration",
)
AIR_QUALITY_VARIABLES = (
    "pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone",
    "aerosol_optical_depth", "dust", "uv_index", "us_aqi", "us_aqi_pm2_5", "us_aqi_pm10",
    "us_aqi_nitrogen_dioxide", "us_aqi_ozone", "us_aqi_sulphur_dioxide",
    "us_aqi_carbon_monoxide", "european_aqi",
)
# Variables stored as smallint; all others are float.
SMALLINT_VARIABLES = ("weather_code", "is_day")
VARIABLES = {"weather": WEATHER_VARIABLES, "air_quality": AIR_QUALITY_VARIABLES}
TABLES = {"weather": "weather_responses", "air_quality": "air_responses"}
LINEAGE = "data_type, pipeline_run_id, insertion_id, inserted_at"


def _value(i: int, name: str) -> str:
    raw = f"series[{i + 1}][k + 1]"
    v = f"CASE WHEN isnan({raw}) THEN NULL ELSE {raw} END"
    if name in SMALLINT_VARIABLES:
        return f"CAST(round({v}) AS SMALLINT) AS {name}"
    return f"CAST({v} AS FLOAT) AS {name}"


def flatten_cte(source: str, where: str = "TRUE", name: str = "flat") -> str:
    """One row per valid response step, with the response's own columns kept."""
    names = VARIABLES[source]
    values = ",\n         ".join(_value(i, n) for i, n in enumerate(names))
    return f"""{name}_sized AS (
  SELECT *, CASE WHEN step_s > 0 THEN (end_s - start_s) // step_s END AS n
  FROM {TABLES[source]} WHERE {where}),
{name}_ok AS (
  SELECT * FROM {name}_sized
  WHERE n > 0 AND len(series) = {len(names)}
    AND list_bool_and(list_transform(series, lambda a: len(a) = n))),
{name}_steps AS (SELECT *, unnest(range(n)) AS k FROM {name}_ok),
{name} AS (
  SELECT CAST(cell_id AS INTEGER) AS cell_id, CAST(src_lat AS FLOAT) AS src_lat,
         CAST(src_lon AS FLOAT) AS src_lon, to_timestamp(start_s + k * step_s) AS valid_time,
         {values},
         data_type, landed_at, start_s
  FROM {name}_steps)"""


def _columns(source: str) -> str:
    return ", ".join(VARIABLES[source])


def local_date(col: str) -> str:
    """Local date at UTC+05:30 of a UTC instant."""
    return f"CAST(({col} AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE)"


def load_sql(source: str, data_type: str, first: str, last: str,
             landed_before: str | None = None) -> str:
    where = f"data_type = '{data_type}'"
    if landed_before:
        where += f" AND landed_at < TIMESTAMPTZ '{landed_before}'"
    return f"""WITH {EDGES_CTE}, {OUTLINE_CTE}, {grid_cte()}, {mask_cte()},
{flatten_cte(source, where)},
windowed AS (
  SELECT * FROM flat
  WHERE cell_id IN (SELECT cell_id FROM mask)
    AND {local_date('valid_time')} BETWEEN DATE '{first}' AND DATE '{last}'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id, valid_time
                                 ORDER BY landed_at DESC, start_s DESC) AS rn
    FROM windowed) WHERE rn = 1)
SELECT cell_id, src_lat, src_lon, valid_time, {_columns(source)},
       '{data_type}' AS data_type, '{source}-grid' AS pipeline_run_id,
       'run-0001' AS insertion_id, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS inserted_at
FROM latest"""


WEATHER_HISTORY_LOAD_SQL = load_sql("weather", "historical", "2024-06-01", "2024-06-30")
WEATHER_FORECAST_LOAD_SQL = load_sql("weather", "forecast", "2024-06-20", "2024-06-26",
                                     "2024-06-20 18:30:00+00")
AIR_QUALITY_HISTORY_LOAD_SQL = load_sql("air_quality", "historical", "2024-06-01", "2024-06-30")
AIR_QUALITY_FORECAST_LOAD_SQL = load_sql("air_quality", "forecast", "2024-06-20", "2024-06-26",
                                         "2024-06-20 18:30:00+00")

HOURLY_FLATTEN_SQL = f"""WITH {flatten_cte('air_quality')}
SELECT cell_id, src_lat, src_lon, valid_time, {_columns('air_quality')}, data_type, landed_at
FROM flat"""

UNION_BATCHES_SQL = f"""WITH {flatten_cte('weather')}
SELECT cell_id, src_lat, src_lon, valid_time, {_columns('weather')}, data_type FROM flat"""

LINEAGE_STAMP_SQL = f"""WITH {flatten_cte('air_quality')}
SELECT cell_id, src_lat, src_lon, valid_time, {_columns('air_quality')},
       'historical' AS data_type, 'air_quality-grid' AS pipeline_run_id,
       'run-0001' AS insertion_id, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS inserted_at
FROM flat"""

SCHEMA_CONFORM_SQL = """WITH cat AS (
  SELECT DISTINCT position, variable, stored_type FROM variable_catalog WHERE source = 'weather'),
n AS (SELECT count(*) AS n_vars FROM cat),
cols AS (
  SELECT 0 AS position, 'cell_id' AS column_name, 'int' AS spark_type
  UNION ALL SELECT 1, 'src_lat', 'float' UNION ALL SELECT 2, 'src_lon', 'float'
  UNION ALL SELECT 3, 'valid_time', 'timestamp'
  UNION ALL SELECT position + 4, variable,
                   CASE WHEN stored_type = 'smallint' THEN 'smallint' ELSE 'float' END FROM cat
  UNION ALL SELECT n_vars + 4, 'data_type', 'string' FROM n
  UNION ALL SELECT n_vars + 5, 'pipeline_run_id', 'string' FROM n
  UNION ALL SELECT n_vars + 6, 'insertion_id', 'string' FROM n
  UNION ALL SELECT n_vars + 7, 'inserted_at', 'timestamp' FROM n)
SELECT CAST(position AS INTEGER) AS position, column_name, spark_type,
       column_name NOT IN ('cell_id', 'valid_time', 'data_type', 'src_lat', 'src_lon',
                           'pipeline_run_id', 'inserted_at') AS nullable
FROM cols"""

EXTRACT_COLUMNS = ("cell_id, src_lat, src_lon, time AS valid_time, "
                   + ", ".join(AIR_QUALITY_VARIABLES) + ", " + LINEAGE)

DATASET_CSV_SCAN_SQL = f"SELECT {EXTRACT_COLUMNS} FROM aq_extracts"


def _nan_null(name: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"


NAN_TO_NULL_COLUMNS = ("cell_id, src_lat, src_lon, time AS valid_time, "
                       + ", ".join(_nan_null(n) for n in AIR_QUALITY_VARIABLES) + ", " + LINEAGE)

NAN_TO_NULL_SQL = f"SELECT {NAN_TO_NULL_COLUMNS} FROM aq_extracts"

POSTAL_TSV_SCAN_SQL = """SELECT * FROM postal_points WHERE lat IS NOT NULL AND lon IS NOT NULL"""

UNION_OLD_NEW_SQL = f"""WITH {flatten_cte('air_quality')}
SELECT {EXTRACT_COLUMNS}, CAST(NULL AS TIMESTAMPTZ) AS landed_at FROM aq_extracts
UNION ALL
SELECT cell_id, src_lat, src_lon, valid_time, {_columns('air_quality')}, data_type,
       NULL, NULL, NULL, landed_at FROM flat"""
