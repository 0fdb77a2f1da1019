"""DuckDB reference queries that define the expected output of each load in the tests."""

from lakeprep.defaults import DEPARTMENT, RUN_DATE
from lakeprep.functions.sql import (
    date_sql,
    double_sql,
    normalize_text_sql,
    integer_sql,
    iso_date_sql,
    null_if_missing_sql,
    whole_part_sql,
)
from lakeprep.plans.taxi import CHARGE_COLUMNS
from lakeprep.sources.raw import SCHEMAS
from lakeprep.sources.sql import CSV_RECORDS_SQL, JSON_OBJECTS_SQL

PLACE_JOIN_CONDITION = "departamento = nom_dpto AND ciudad = nom_mpio"
COORDINATES = (
    f"{double_sql('latitud')} AS LATITUD, {double_sql('longitud')} AS LONGITUD"
)

_SERIAL = f"if(serial IS NULL, 0, {whole_part_sql('serial')})"
_CLEAN_COLUMNS = f"""
    id_orden AS ID_ORDEN, id_cliente AS ID_CLIENTE, departamento AS DEPARTAMENTO, ciudad AS CIUDAD,
    coalesce(producto, 'NO_ESPECIFICA') AS PRODUCTO, {_SERIAL} AS SERIAL,
    {date_sql("fecha_instalacion")} AS FECHA_INSTALACION,
    {date_sql("fecha_terminacion")} AS FECHA_TERMINACION, observaciones AS OBSERVACIONES
"""
_EXPORT_ID_COLUMNS = ("ID_ORDEN", "ID_CLIENTE")
_EXPORT_TEXT_COLUMNS = (
    "DEPARTAMENTO",
    "CIUDAD",
    "PRODUCTO",
    "SERIAL",
    "FECHA_INSTALACION",
    "FECHA_TERMINACION",
    "OBSERVACIONES",
)
_TOWN_KEYS = (
    "cod_mpio",
    "nom_mpio",
    "cod_dpto",
    "nom_dpto",
    "tipo",
    "latitud",
    "longitud",
)
_TOWN_VALUES = ", ".join(f"item ->> '{key}' AS {key}" for key in _TOWN_KEYS)


def _field_sql(name: str) -> str:
    return null_if_missing_sql(f"fields[list_position(names, '{name}')]")


# Municipality register

PREPARED_MUNICIPALITIES_SQL = f"""
SELECT cod_mpio AS COD_MPIO, nom_mpio AS NOM_MPIO, cod_dpto AS COD_DPTO, nom_dpto AS NOM_DPTO,
       {COORDINATES}
FROM municipalities WHERE nom_dpto = '{DEPARTMENT}'
"""

REGISTER_RECORDS_SQL = f"""
SELECT page_id, {_TOWN_VALUES}, item ->> 'altitud' AS altitud,
       item ->> '$.geo_municipio.type' AS geo_type,
       (item ->> '$.geo_municipio.coordinates[0]')::DOUBLE AS geo_longitude,
       (item ->> '$.geo_municipio.coordinates[1]')::DOUBLE AS geo_latitude
FROM ({JSON_OBJECTS_SQL})
"""

_TOWN_RECORDS = f"""
SELECT * FROM (SELECT {_TOWN_VALUES}, fetched_at, page_id, item_no FROM ({JSON_OBJECTS_SQL}))
WHERE cod_mpio IS NOT NULL
"""

_LATEST_TOWN_RECORDS = f"""
SELECT DISTINCT ON (cod_mpio) * FROM ({_TOWN_RECORDS})
ORDER BY cod_mpio, fetched_at DESC, page_id DESC, item_no DESC
"""

MERGED_REGISTER_SQL = f"""
SELECT {", ".join(f"if(n.cod_mpio IS NULL, m.{key}, n.{key}) AS {key}" for key in _TOWN_KEYS)},
       CASE WHEN m.cod_mpio IS NULL THEN 'inserted'
            WHEN n.cod_mpio IS NULL THEN 'unchanged'
            WHEN {" OR ".join(f"m.{key} IS DISTINCT FROM n.{key}" for key in _TOWN_KEYS)}
            THEN 'updated' ELSE 'unchanged' END AS merge_action,
       n.fetched_at AS as_of
FROM municipalities m FULL JOIN ({_LATEST_TOWN_RECORDS}) n ON m.cod_mpio = n.cod_mpio
"""

TOWN_VERSIONS_SQL = f"""
WITH instants AS (
    SELECT DISTINCT ON (cod_mpio, fetched_at) *, [nom_mpio, latitud, longitud] AS state
    FROM ({_TOWN_RECORDS}) ORDER BY cod_mpio, fetched_at, page_id DESC, item_no DESC),
starts AS (
    SELECT *, row_number() OVER town AS seen, count(*) OVER (PARTITION BY cod_mpio) AS n_seen
    FROM instants WINDOW town AS (PARTITION BY cod_mpio ORDER BY fetched_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER town)
SELECT cod_mpio, (row_number() OVER town)::INTEGER AS version_no, nom_mpio, latitud, longitud,
       fetched_at AS valid_from, lead(fetched_at) OVER town AS valid_to,
       coalesce(lead(seen) OVER town, n_seen + 1) - seen AS n_sightings
FROM starts WINDOW town AS (PARTITION BY cod_mpio ORDER BY fetched_at)
"""

# Installations

CLEANED_INSTALLATIONS_SQL = f"""
SELECT {_CLEAN_COLUMNS}, recibido_en AS RECIBIDO_EN
FROM installations WHERE departamento = '{DEPARTMENT}'
"""

GEOCODED_COUNTRY_SQL = f"""
SELECT {_CLEAN_COLUMNS}, recibido_en AS RECIBIDO_EN, {COORDINATES}, DATE '{RUN_DATE}' AS f_actual
FROM installations JOIN municipalities ON {PLACE_JOIN_CONDITION}
"""

GEOCODED_DEPARTMENT_SQL = f"{GEOCODED_COUNTRY_SQL} WHERE departamento = '{DEPARTMENT}'"

EXPORT_RECORDS_SQL = f"""
SELECT file_id, {", ".join(f"{integer_sql(_field_sql(name))} AS {name}" for name in _EXPORT_ID_COLUMNS)},
       {", ".join(f"{_field_sql(name)} AS {name}" for name in _EXPORT_TEXT_COLUMNS)}
FROM ({CSV_RECORDS_SQL})
"""

GEOCODED_DOWNLOADS_SQL = f"""
SELECT {_CLEAN_COLUMNS}, {COORDINATES}, DATE '{RUN_DATE}' AS f_actual
FROM ({EXPORT_RECORDS_SQL}) JOIN ({_LATEST_TOWN_RECORDS}) ON {PLACE_JOIN_CONDITION}
WHERE departamento = '{DEPARTMENT}'
"""

NORMALIZED_GEOCODING_SQL = f"""
SELECT id_orden AS ID_ORDEN, recibido_en AS RECIBIDO_EN, departamento AS DEPARTAMENTO,
       ciudad AS CIUDAD, cod_mpio AS COD_MPIO,
       CASE WHEN cod_mpio IS NULL THEN 'none' WHEN {PLACE_JOIN_CONDITION} THEN 'exact'
            ELSE 'folded' END AS MATCH_KIND,
       {COORDINATES}
FROM (SELECT *, row_number() OVER () AS row_id FROM installations)
LEFT JOIN municipalities ON {normalize_text_sql("departamento")} = {normalize_text_sql("nom_dpto")}
                        AND {normalize_text_sql("ciudad")} = {normalize_text_sql("nom_mpio")}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY MATCH_KIND, cod_mpio) = 1
"""

EXTRACT_HISTORY_SQL = """
SELECT f_actual, count(*) AS n_rows, count(DISTINCT id_orden) AS n_orders,
       max(recibido_en) AS last_received
FROM (SELECT *, unnest(['2025-01-01', '2025-02-01', '2025-03-01']::DATE[]) AS f_actual
      FROM installations)
WHERE recibido_en < f_actual GROUP BY ALL
"""

# Orders


def _current_orders_sql(condition: str) -> str:
    return f"""
    SELECT * FROM installations WHERE id_orden IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY id_orden ORDER BY recibido_en DESC, id_cliente DESC NULLS LAST,
        {", ".join(f"{name} DESC NULLS LAST" for name in _EXPORT_TEXT_COLUMNS)}) = 1
    """


CURRENT_ORDERS_SQL = _current_orders_sql("true")

SERVICE_PERIODS_SQL = f"""
SELECT * FROM (
    SELECT *, {date_sql("fecha_instalacion")} AS began, {date_sql("fecha_terminacion")} AS ended
    FROM ({CURRENT_ORDERS_SQL}))
WHERE began IS NOT NULL AND (ended IS NULL OR ended >= began)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name.lower()}', NULL)"
    for name in ("ID_CLIENTE", *_EXPORT_TEXT_COLUMNS[1:])
)

ORDER_CHANGES_SQL = f"""
WITH o AS (SELECT * FROM ({_current_orders_sql("recibido_en < DATE '2024-07-01'")})
           WHERE departamento = '{DEPARTMENT}'),
     n AS (SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE departamento = '{DEPARTMENT}')
SELECT id_orden, 'added' AS change_kind, NULL AS changed_columns FROM n ANTI JOIN o USING (id_orden)
UNION ALL
SELECT id_orden, 'removed', NULL FROM o ANTI JOIN n USING (id_orden)
UNION ALL
SELECT id_orden, 'changed', concat_ws(',', {_CHANGED_COLUMNS}) AS differing
FROM o JOIN n USING (id_orden) WHERE differing <> ''
"""

# Taxi trips

TAXI_TRIPS_SQL = "SELECT * FROM taxi_trips"

_AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")

NET_TRIPS_SQL = f"""
WITH marked AS (
    SELECT *, list_min(numbers) < 0 AND list_max(numbers) <= 0 AS is_reversal
    FROM (SELECT *, [x FOR x IN [0, {", ".join(_AMOUNT_COLUMNS)}] IF NOT isnan(x)] AS numbers
          FROM taxi_trips))
SELECT * EXCLUDE (numbers, is_reversal) FROM marked WHERE NOT is_reversal
EXCEPT ALL
SELECT * EXCLUDE (numbers, is_reversal) REPLACE ({", ".join(f"-{name} AS {name}" for name in _AMOUNT_COLUMNS)})
FROM marked WHERE is_reversal
"""

VENDOR_VALIDATION_SQL = """
SELECT vendorid,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                 OR pulocationid IS NULL OR dolocationid IS NULL
                 OR (isfinite(trip_distance) AND isfinite(total_amount)) IS NOT TRUE
                 THEN 'incomplete'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> '2025-01' THEN 'outside_month'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_duration'
            WHEN trip_distance <= 0 OR trip_distance > 500 THEN 'bad_distance'
            WHEN total_amount < 0 THEN 'negative_total'
            ELSE 'accepted' END AS verdict,
       count(*) AS n_trips, count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS vendor_share
FROM taxi_trips GROUP BY vendorid, verdict
"""

RELOADED_DAYS_SQL = """
WITH trips AS (
    SELECT *, tpep_pickup_datetime::DATE AS pickup_date,
           pickup_date BETWEEN '2025-01-10' AND '2025-01-12' AS reloaded
    FROM taxi_trips)
SELECT pickup_date, count(*) AS n_trips, count(*) FILTER (total_amount < 0) AS n_negative
FROM (SELECT * FROM trips WHERE reloaded IS NOT TRUE
      UNION ALL
      SELECT DISTINCT * FROM trips WHERE reloaded AND isfinite(total_amount) AND total_amount >= 0)
GROUP BY ALL
"""

# Sales

SALES_SQL = "SELECT * FROM sales_raw"

TYPED_SALES_SQL = """
SELECT try_cast(order_id AS INTEGER) AS order_id, try_cast(customer_id AS INTEGER) AS customer_id,
       product, try_cast(quantity AS INTEGER) AS quantity, price, order_date
FROM sales_raw
"""

CLEAN_SALES_SQL = f"""
SELECT *, count(*) AS n_copies
FROM (SELECT * REPLACE (try_cast(quantity AS INTEGER) AS quantity,
                        {iso_date_sql("order_date")} AS order_date)
      FROM sales_raw WHERE isfinite(price))
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

# All loads

STAGED_TABLES_SQL = " UNION ALL ".join(f"""SELECT 'staging.{table}' AS table_name,
               '{":".join(schema.split()).replace(",:", ",")}' AS table_schema, count(*) AS n_rows
        FROM {table}""" for table, schema in SCHEMAS.items())

LOAD_REPORT_SQL = f"""
SELECT *, DATE '{RUN_DATE}' AS run_date FROM (
    SELECT 'gold.clientes_inst' AS table_name, count(*) AS n_source_rows,
           (SELECT count(*) FROM ({GEOCODED_DEPARTMENT_SQL})) AS n_rows
    FROM installations
    UNION ALL SELECT 'gold.yellowtrip', count(*), count(*) FROM taxi_trips
    UNION ALL SELECT 'sales.sales_data_raw', count(*), count(*) FROM sales_raw)
"""

# Individual steps

INSTALLATIONS_SQL = "SELECT * FROM installations"
INSTALLATIONS_WITHOUT_NOTES_SQL = "SELECT * EXCLUDE (observaciones) FROM installations"
INSTALLATION_PLACES_SQL = "SELECT id_orden, departamento, ciudad FROM installations"
DEPARTMENT_INSTALLATIONS_SQL = (
    f"SELECT * FROM installations WHERE departamento = '{DEPARTMENT}'"
)
NUMERIC_SERIALS_SQL = (
    f"SELECT * REPLACE ({double_sql('serial')} AS serial) FROM installations"
)
INT_SERIALS_SQL = f"SELECT * REPLACE ({_SERIAL} AS serial) FROM installations"
STAMPED_INSTALLATIONS_SQL = (
    f"SELECT *, DATE '{RUN_DATE}' AS f_actual FROM installations"
)

RENAMED_INSTALLATIONS_SQL = f"""
SELECT * FROM installations AS renamed({", ".join((*_EXPORT_ID_COLUMNS, *_EXPORT_TEXT_COLUMNS))}, RECIBIDO_EN)
"""

DATED_INSTALLATIONS_SQL = f"""
SELECT * REPLACE ({date_sql("fecha_instalacion")} AS fecha_instalacion,
                  {date_sql("fecha_terminacion")} AS fecha_terminacion)
FROM installations
"""

FILLED_PRODUCTS_SQL = """
SELECT * REPLACE (coalesce(producto, 'NO_ESPECIFICA') AS producto) FROM installations
"""

INSTALLATIONS_WITH_TOWNS_SQL = f"""
SELECT installations.*, cod_mpio, latitud, longitud
FROM installations JOIN municipalities ON {PLACE_JOIN_CONDITION}
"""

CLEANED_PROFILE_SQL = f"""
SELECT generate_subscripts(present, 1)::INTEGER AS position,
       unnest({[*_EXPORT_ID_COLUMNS, *_EXPORT_TEXT_COLUMNS, "RECIBIDO_EN"]}) AS column_name,
       unnest(['bigint', 'bigint', 'string', 'string', 'string', 'int', 'date', 'date', 'string',
               'timestamp_ntz']) AS data_type,
       unnest(present) AS n_non_null, (SELECT count(*) FROM installations) AS n_rows
FROM (SELECT [*COLUMNS(*)] AS present
      FROM (SELECT count(COLUMNS(*))
            FROM (SELECT {_CLEAN_COLUMNS}, recibido_en FROM installations)))
"""

LATEST_INSTALLATIONS_SQL = f"""
SELECT * FROM installations
ORDER BY recibido_en DESC,
         {", ".join(f"{name} DESC NULLS LAST" for name in (*_EXPORT_ID_COLUMNS, *_EXPORT_TEXT_COLUMNS))}
LIMIT 10
"""
