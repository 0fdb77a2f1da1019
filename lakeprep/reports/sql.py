"""Reference DuckDB queries that the tests use to verify each report's output."""

from lakeprep.defaults import RUN_DATE
from lakeprep.functions.sql import iso_date_sql, positive_sum_sql
from lakeprep.plans.sql import COORDINATES, PLACE_JOIN_CONDITION, SERVICE_PERIODS_SQL

# Services

MONTHLY_ACTIVITY_SQL = f"""
SELECT departamento, month_start,
       count(*) FILTER (began BETWEEN month_start AND month_end) AS n_started,
       count(*) FILTER (ended BETWEEN month_start AND month_end) AS n_ended,
       count(*) FILTER (began <= month_end AND (ended IS NULL OR ended > month_end)) AS n_active
FROM (SELECT *, last_day(month_start) AS month_end
      FROM (SELECT departamento, began, ended,
                   unnest(range(DATE '2021-01-01', DATE '{RUN_DATE}', INTERVAL 1 MONTH))::DATE
                       AS month_start
            FROM ({SERVICE_PERIODS_SQL})))
GROUP BY ALL
"""

MERGED_SERVICE_PERIODS_SQL = f"""
WITH orders AS (FROM ({SERVICE_PERIODS_SQL}) WHERE id_cliente IS NOT NULL),
starts AS (
    SELECT DISTINCT id_cliente, began AS period_start FROM orders own
    WHERE NOT EXISTS (FROM orders other
                      WHERE other.id_cliente = own.id_cliente AND other.began < own.began
                        AND (other.ended IS NULL OR other.ended >= own.began))),
periods AS (
    SELECT orders.id_cliente, period_start, count(*) AS n_orders,
           CASE WHEN count(ended) = count(*) THEN max(ended) END AS period_end
    FROM orders ASOF JOIN starts ON orders.id_cliente = starts.id_cliente AND began >= period_start
    GROUP BY 1, 2)
SELECT id_cliente, (row_number() OVER own)::INTEGER AS period_no, period_start, period_end,
       n_orders, (period_start - lag(period_end) OVER own)::INTEGER AS gap_days
FROM periods WINDOW own AS (PARTITION BY id_cliente ORDER BY period_start)
"""

RETENTION_SQL = f"""
SELECT coalesce(producto, 'NO_ESPECIFICA') AS producto, year(began)::INTEGER AS start_year,
       horizon_days, count(*) AS n_observed,
       count(*) FILTER (ended IS NULL OR ended > began + horizon_days) AS n_retained,
       n_retained / n_observed AS retention
FROM (SELECT *, unnest([90, 365, 730]) AS horizon_days FROM ({SERVICE_PERIODS_SQL}))
WHERE began + horizon_days < DATE '{RUN_DATE}' GROUP BY 1, 2, 3
"""

# Coverage

CITY_MAP_SQL = f"""
SELECT cod_mpio AS COD_MPIO, nom_dpto AS NOM_DPTO, nom_mpio AS NOM_MPIO, {COORDINATES},
       count(ciudad) AS n_rows, count(DISTINCT id_orden) AS n_orders,
       count(DISTINCT id_cliente) AS n_customers
FROM municipalities LEFT JOIN installations ON {PLACE_JOIN_CONDITION} GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
SELECT cod_mpio,
       (row_number() OVER (town ORDER BY n_orders DESC, producto))::INTEGER AS product_rank,
       producto, n_orders, n_orders / sum(n_orders) OVER town AS order_share
FROM (SELECT cod_mpio, coalesce(producto, 'NO_ESPECIFICA') AS producto,
             count(DISTINCT id_orden) AS n_orders
      FROM installations JOIN municipalities ON {PLACE_JOIN_CONDITION}
      WHERE id_orden IS NOT NULL GROUP BY 1, 2)
WINDOW town AS (PARTITION BY cod_mpio) QUALIFY product_rank <= 3
"""

LOCATED_TOWNS_SQL = f"""
SELECT * FROM (SELECT cod_mpio, nom_dpto, nom_mpio, {COORDINATES} FROM municipalities)
WHERE abs(latitud) <= 90 AND abs(longitud) <= 180
"""

CATCHMENT_AREAS_SQL = f"""
WITH towns AS ({LOCATED_TOWNS_SQL}),
areas AS (
    SELECT a.cod_mpio, b.cod_mpio AS neighbour, b.nom_dpto, b.nom_mpio
    FROM towns a JOIN towns b ON 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitud - b.latitud) / 2) ^ 2
        + cos(radians(a.latitud)) * cos(radians(b.latitud))
          * sin(radians(a.longitud - b.longitud) / 2) ^ 2))) <= 25)
SELECT cod_mpio, count(DISTINCT neighbour) AS n_towns, count(DISTINCT id_orden) AS n_orders,
       count(DISTINCT id_cliente) AS n_customers
FROM areas LEFT JOIN installations ON {PLACE_JOIN_CONDITION} GROUP BY ALL
"""

# Taxi trips

DAILY_SUMMARY_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS pickup_date, payment_type, count(*) AS n_trips,
       {positive_sum_sql("total_amount")} AS charged,
       {positive_sum_sql("-total_amount")} AS refunded,
       {positive_sum_sql("tip_amount")} AS tips,
       median(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7)
           FILTER (tpep_dropoff_datetime > tpep_pickup_datetime) AS median_minutes
FROM taxi_trips GROUP BY ALL
"""

TOP_ROUTES_SQL = """
SELECT pulocationid,
       (row_number() OVER (origin ORDER BY n_trips DESC, dolocationid))::INTEGER AS route_rank,
       dolocationid, n_trips, n_trips / sum(n_trips) OVER origin AS trip_share, mean_fare
FROM (SELECT pulocationid, dolocationid, count(*) AS n_trips, avg(fare_amount) AS mean_fare
      FROM taxi_trips
      WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
            AND isfinite(fare_amount) AND fare_amount > 0
      GROUP BY ALL)
WINDOW origin AS (PARTITION BY pulocationid) QUALIFY route_rank <= 5
"""

# Sales

_PRICED_LINES = f"""
SELECT *, {iso_date_sql("order_date")} AS order_day FROM (SELECT DISTINCT * FROM sales_raw)
WHERE try_cast(quantity AS INTEGER) IS NOT NULL AND isfinite(price) AND price >= 0
      AND order_day IS NOT NULL
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE WHEN month_start IS NULL THEN 'total' WHEN product IS NULL THEN 'month'
            ELSE 'product' END AS grain,
       month_start, product, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       sum(quantity)::BIGINT AS net_units, sum(greatest(quantity, 0) * price) AS sold,
       sum(greatest(-quantity, 0) * price) AS returned
FROM (SELECT * REPLACE (coalesce(product, 'NO_ESPECIFICA') AS product),
             date_trunc('month', order_day)::DATE AS month_start
      FROM ({_PRICED_LINES}))
GROUP BY ROLLUP (month_start, product) HAVING count(*) > 0
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH purchases AS (SELECT * FROM ({_PRICED_LINES}) WHERE customer_id IS NOT NULL AND quantity > 0),
favourites AS (
    SELECT customer_id, product AS top_product FROM purchases WHERE product IS NOT NULL
    GROUP BY customer_id, product
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, product) = 1)
SELECT customer_id, min(order_day) AS first_order, max(order_day) AS last_order,
       (DATE '{RUN_DATE}' - max(order_day))::INTEGER AS days_since_last,
       count(DISTINCT order_id) AS n_orders, sum(quantity * price) AS spend, top_product
FROM purchases LEFT JOIN favourites USING (customer_id) GROUP BY customer_id, top_product
"""
