"""DuckDB reference queries for testing each stream's output after all input is processed."""

from lakeprep.functions.sql import positive_sum_sql
from lakeprep.plans.sql import CURRENT_ORDERS_SQL, EXPORT_RECORDS_SQL

DEDUPLICATED_RECORDS_SQL = f"""
SELECT * EXCLUDE (file_id) FROM ({EXPORT_RECORDS_SQL})
WHERE file_id IN (SELECT min(file_id) FROM installation_files WHERE http_status = 200 GROUP BY body)
"""

ORDERS_PER_CITY_SQL = f"""
SELECT departamento, ciudad, count(*) AS n_orders, count(*) - count(fecha_terminacion) AS n_open,
       max(recibido_en) AS last_received
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""

HOURLY_PICKUPS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pulocationid, count(*) AS n_trips,
       {positive_sum_sql("fare_amount")} AS fares
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""

DISTINCT_SALES_SQL = "SELECT DISTINCT * FROM sales_raw"
