-- Orders by weekday and hour.
-- DuckDB over the raw tables registered as views under their own names.
with stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
)
select cast(dayofweek(order_purchase_timestamp) as integer) as day_of_week, cast(hour(order_purchase_timestamp) as integer) as hour_of_day, count(*) as orders_count, (CASE WHEN ((select count(*) from stg_orders where order_purchase_timestamp is not null)) IS NULL OR ((select count(*) from stg_orders where order_purchase_timestamp is not null)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((count(*)) * 1 AS HUGEINT) * 1)) * sign((CAST(((select count(*) from stg_orders where order_purchase_timestamp is not null)) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((count(*)) * 1 AS HUGEINT) * 1)) * 1000000 + abs((CAST(((select count(*) from stg_orders where order_purchase_timestamp is not null)) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST(((select count(*) from stg_orders where order_purchase_timestamp is not null)) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.000001' AS DECIMAL(18,6)) AS DECIMAL(38,6)) END) as share_of_week from stg_orders where order_purchase_timestamp is not null group by 1, 2 order by 1, 2
