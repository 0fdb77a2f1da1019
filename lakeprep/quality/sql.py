"""Reference DuckDB queries that the tests use to verify each audit's output."""

from lakeprep.functions.sql import (
    NUMBER_PATTERN,
    date_sql,
    double_sql,
    integer_sql,
    null_if_missing_sql,
    whole_part_sql,
    year_first_date_sql,
)
from lakeprep.plans.sql import PLACE_JOIN_CONDITION, SERVICE_PERIODS_SQL
from lakeprep.quality.taxi import CHARGE_COLUMNS
from lakeprep.sources.sql import CSV_FILES_SQL, JSON_OBJECTS_SQL, LOADABLE_FILES_SQL

# Downloads

DOWNLOAD_AUDIT_SQL = f"""
WITH files AS ({CSV_FILES_SQL})
SELECT file_id,
       CASE WHEN list_unique(names) < len(names) THEN 'name_collision'
            WHEN list_has_all(names, ['DEPARTAMENTO', 'CIUDAD', 'PRODUCTO', 'SERIAL',
                                      'FECHA_INSTALACION', 'FECHA_TERMINACION']) THEN 'ok'
            ELSE 'missing_column' END AS outcome,
       len(records) AS n_records,
       len([r FOR r IN records IF len(r) < len(names)]) AS n_short,
       len([r FOR r IN records IF len(r) > len(names)]) AS n_surplus,
       min(file_id) OVER (PARTITION BY body) AS first_copy_id
FROM files WHERE http_status = 200 AND names IS NOT NULL
UNION ALL BY NAME
SELECT file_id, if(http_status = 200, 'empty', 'http_error') AS outcome
FROM files WHERE http_status <> 200 OR names IS NULL
"""

HEADER_SPELLINGS_SQL = f"""
SELECT raw_name, column_name, count(DISTINCT file_id) AS n_files,
       count(DISTINCT file_id) FILTER (n_uses > 1) AS n_colliding_files
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, column_name) AS n_uses
      FROM (SELECT file_id, unnest(header) AS raw_name, unnest(names) AS column_name
            FROM ({CSV_FILES_SQL}) WHERE http_status = 200))
GROUP BY ALL
"""

COLUMN_TYPES_SQL = f"""
WITH records AS (
    SELECT names, unnest([r FOR r IN records IF len(r) <= len(names)] || [[]]) AS fields
    FROM ({LOADABLE_FILES_SQL})),
cells AS (
    SELECT column_name, {null_if_missing_sql("field")} AS cell
    FROM (SELECT unnest(names) AS column_name, unnest(fields) AS field FROM records))
SELECT column_name, count(cell) AS n_values, count({integer_sql("cell")}) AS n_integers,
       count(*) FILTER (regexp_full_match(trim(cell, ' '), '{NUMBER_PATTERN}')) AS n_numbers,
       CASE WHEN n_values = 0 THEN 'string' WHEN n_integers = n_values THEN 'bigint'
            WHEN n_numbers = n_values THEN 'double' ELSE 'string' END AS inferred_type
FROM cells GROUP BY column_name
"""

# Municipality register

KEY_PROFILE_SQL = f"""
WITH objects AS ({JSON_OBJECTS_SQL})
SELECT key_name, count(item ->> key_name) AS n_filled, count(*) - n_filled AS n_null,
       (SELECT count(*) FROM objects) - count(*) AS n_absent,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(json_keys(item)) AS key_name FROM objects) GROUP BY key_name
"""

INVALID_TOWNS_SQL = f"""
SELECT cod_mpio, nom_dpto, nom_mpio, nom_dpto IS NULL OR nom_mpio IS NULL AS no_name,
       NOT no_name AND count(*) OVER (PARTITION BY nom_dpto, nom_mpio) > 1 AS repeated_name,
       (abs({double_sql("latitud")}) <= 90 AND abs({double_sql("longitud")}) <= 180) IS NOT TRUE
           AS bad_coordinates,
       (SELECT count(*) FROM installations WHERE {PLACE_JOIN_CONDITION}) AS n_installations
FROM municipalities QUALIFY no_name OR repeated_name OR bad_coordinates
"""

COORDINATE_REPAIRS_SQL = f"""
SELECT cod_mpio, nom_dpto, nom_mpio, point[2] AS latitud, point[1] AS longitud, n_installations
FROM ({INVALID_TOWNS_SQL})
JOIN (SELECT cod_mpio, geo_municipio.coordinates AS point FROM municipalities) USING (cod_mpio)
WHERE bad_coordinates AND abs(point[2]) <= 90 AND abs(point[1]) <= 180
"""

# Geocoding

RECONCILIATION_SQL = f"""
SELECT departamento, count(*) AS n_read, count(*) - count(ciudad) AS n_no_city,
       count(ciudad) FILTER (n_towns = 0) AS n_unmatched,
       count(*) FILTER (n_towns > 0) AS n_matched,
       count(*) FILTER (n_towns > 1) AS n_multiplied, sum(n_towns)::BIGINT AS n_published
FROM (SELECT *, (SELECT count(*) FROM municipalities WHERE {PLACE_JOIN_CONDITION}) AS n_towns
      FROM installations)
GROUP BY ALL
"""

UNMATCHED_PLACES_SQL = f"""
SELECT departamento, ciudad,
       CASE WHEN departamento IS NULL OR ciudad IS NULL THEN 'missing'
            WHEN (departamento IN (SELECT nom_dpto FROM municipalities)) IS NOT TRUE
                 THEN 'unknown_department'
            WHEN ciudad IN (SELECT nom_mpio FROM municipalities) THEN 'other_department'
            ELSE 'unknown_city' END AS reason,
       count(*) AS n_rows, count(DISTINCT id_cliente) AS n_customers,
       max(recibido_en) AS last_received
FROM installations ANTI JOIN municipalities ON {PLACE_JOIN_CONDITION} GROUP BY departamento, ciudad
"""

TOWN_SUGGESTIONS_SQL = f"""
WITH pairs AS (
    SELECT departamento, ciudad, cod_mpio, nom_mpio,
           regexp_extract_all(upper(trim(ciudad, ' ')), '(?s).') AS typed,
           regexp_extract_all(upper(trim(nom_mpio, ' ')), '(?s).') AS known
    FROM ({UNMATCHED_PLACES_SQL})
    JOIN municipalities ON upper(trim(departamento, ' ')) = upper(trim(nom_dpto, ' '))
    WHERE ciudad IS NOT NULL AND nom_mpio IS NOT NULL),
distances AS (
    -- levenshtein() counts bytes, so each pair's letters are first renamed to single bytes.
    SELECT * EXCLUDE (typed, known), levenshtein(
        array_to_string([chr(list_position(typed || known, c)) FOR c IN typed], ''),
        array_to_string([chr(list_position(typed || known, c)) FOR c IN known], '')
    )::INTEGER AS edit_distance
    FROM pairs),
nearest AS (
    SELECT DISTINCT ON (departamento, ciudad) * FROM distances WHERE edit_distance <= 2
    ORDER BY departamento, ciudad, edit_distance, cod_mpio)
SELECT departamento, ciudad, n_rows, cod_mpio, nom_mpio, edit_distance
FROM ({UNMATCHED_PLACES_SQL}) LEFT JOIN nearest USING (departamento, ciudad)
WHERE reason <> 'missing'
"""

# Installations

INVALID_INSTALLATIONS_SQL = f"""
SELECT * EXCLUDE (began, ended), concat_ws(',',
    if(coalesce(trim(departamento, ' '), '') = '' OR coalesce(trim(ciudad, ' '), '') = '',
       'no_place', NULL),
    if(fecha_instalacion IS NOT NULL AND began IS NULL, 'bad_start', NULL),
    if(fecha_terminacion IS NOT NULL AND ended IS NULL, 'bad_end', NULL),
    if(ended < began, 'end_before_start', NULL),
    if(serial IS NOT NULL AND {whole_part_sql("serial")} IS NULL, 'bad_serial', NULL)) AS reasons
FROM (SELECT *, {date_sql("fecha_instalacion")} AS began, {date_sql("fecha_terminacion")} AS ended
      FROM installations)
WHERE reasons <> ''
"""

OVERLAPPING_SERIALS_SQL = f"""
WITH holdings AS (
    SELECT trim(serial, ' ') AS serial, began, ended FROM ({SERVICE_PERIODS_SQL})
    WHERE trim(serial, ' ') <> ''),
crowded AS (
    SELECT serial, checked, count(*) AS n_orders
    FROM (SELECT DISTINCT serial, began AS checked FROM holdings) JOIN holdings USING (serial)
    WHERE began <= checked AND (ended IS NULL OR ended > checked)
    GROUP BY ALL HAVING count(*) > 1)
SELECT serial, max(n_orders) AS peak_orders, min(checked) AS first_overlap FROM crowded GROUP BY ALL
"""

YEAR_FIRST_PARSE_FAILURES_SQL = f"""
SELECT id_orden, recibido_en, began AS fecha_instalacion, ended AS fecha_terminacion,
       (n_texts - list_count([began, ended]))::INTEGER AS n_lost
FROM (SELECT id_orden, recibido_en, list_count([fecha_instalacion, fecha_terminacion]) AS n_texts,
             {year_first_date_sql("fecha_instalacion")} AS began,
             {year_first_date_sql("fecha_terminacion")} AS ended
      FROM installations)
"""

_TEXT_PARSERS = {
    "fecha_instalacion": date_sql,
    "fecha_terminacion": date_sql,
    "serial": whole_part_sql,
}
_UNPIVOTED_TEXTS = " UNION ALL ".join(
    f"SELECT '{name}', {name}, {parser(name)} IS NULL FROM installations"
    for name, parser in _TEXT_PARSERS.items()
)

VALUE_PATTERNS_SQL = rf"""
SELECT column_name, regexp_replace(regexp_replace(cell, '\d', '9', 'g'), '\pL+', 'a', 'g') AS shape,
       count(*) AS n_values, count(*) FILTER (unreadable) AS n_unreadable
FROM ({_UNPIVOTED_TEXTS}) texts(column_name, cell, unreadable) WHERE cell IS NOT NULL GROUP BY ALL
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT month_start, len(delays) AS n_rows, delays[(50 * n_rows + 99) // 100] AS p50_days,
       delays[(95 * n_rows + 99) // 100] AS p95_days, delays[(99 * n_rows + 99) // 100] AS p99_days
FROM (SELECT date_trunc('month', happened)::DATE AS month_start,
             list_sort(list((landed - happened)::INTEGER)) AS delays
      FROM (SELECT landed,
                   list_max([d FOR d IN dates IF d BETWEEN '2021-01-01' AND landed]) AS happened
            FROM (SELECT recibido_en::DATE AS landed,
                         [{date_sql("fecha_instalacion")}, {date_sql("fecha_terminacion")}] AS dates
                  FROM installations))
      WHERE happened IS NOT NULL GROUP BY ALL)
"""

# Taxi trips

_NEGATED_AMOUNTS = ", ".join(
    f"-{name} AS {name}" for name in (*CHARGE_COLUMNS, "total_amount")
)
_ITEMIZED_TOTAL = " + ".join(
    f"if(isfinite({name}), {name}, 0)" for name in CHARGE_COLUMNS
)

MATCHED_REVERSALS_SQL = f"""
WITH charged AS (SELECT * FROM taxi_trips WHERE isfinite(total_amount) AND total_amount > 0),
reversed AS (
    SELECT * REPLACE ({_NEGATED_AMOUNTS})
    FROM taxi_trips WHERE isfinite(total_amount) AND total_amount < 0),
kinds AS (
    SELECT *, 'charged' AS kind FROM charged
    UNION ALL SELECT *, 'cancelled' FROM (FROM reversed INTERSECT ALL FROM charged)
    UNION ALL SELECT *, 'orphan' FROM (FROM reversed EXCEPT ALL FROM charged))
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) FILTER (kind = 'charged') AS n_charged,
       count(*) FILTER (kind = 'cancelled') AS n_cancelled,
       count(*) FILTER (kind = 'orphan') AS n_orphans,
       sum(if(kind = 'cancelled', total_amount, 0)) AS cancelled_amount
FROM kinds GROUP BY ALL
"""

CHARGE_RECONCILIATION_SQL = f"""
SELECT vendorid, payment_type, count(*) AS n_trips,
       count(*) FILTER (abs(gap) > 0.005) AS n_mismatched,
       sum(if(gap > 0.005, gap, 0)) AS unitemized, sum(if(gap < -0.005, -gap, 0)) AS unbilled
FROM (SELECT *, total_amount - ({_ITEMIZED_TOTAL}) AS gap FROM taxi_trips WHERE isfinite(total_amount))
GROUP BY ALL
"""

# Profiles


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, position, column_name, data_type, n_non_null,
           (SELECT count(*) FROM {table}) AS n_rows
    FROM (SELECT (row_number() OVER ())::INTEGER AS position, column_name,
                 CASE WHEN column_type = 'VARCHAR' THEN 'string'
                      WHEN column_type = 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN column_type LIKE 'STRUCT%'
                           THEN 'struct<type:string,coordinates:array<double>>'
                      ELSE lower(column_type) END AS data_type
          FROM (DESCRIBE {table}))
    JOIN (UNPIVOT (SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan',
                                   NULL, COLUMNS(*))) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE n_non_null) USING (column_name)
    """


SOURCE_PROFILES_SQL = "UNION ALL".join(
    map(_profile_sql, ("installations", "municipalities", "taxi_trips", "sales_raw"))
)
