-- Days delivered before or after the estimate.
-- DuckDB over the raw tables registered as views under their own names.
with stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
),
d as (select cast(date_diff('day', cast(order_delivered_customer_date as date), cast(order_estimated_delivery_date as date)) as integer) as days_early from stg_orders where order_status = 'delivered' and order_delivered_customer_date is not null), g as (select days_early, count(*) as orders_count from d group by 1) select days_early, orders_count, (CASE WHEN ((select count(*) from d)) IS NULL OR ((select count(*) from d)) = 0 OR (sum(orders_count) over (order by days_early)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((sum(orders_count) over (order by days_early)) * 1 AS HUGEINT) * 1)) * sign((CAST(((select count(*) from d)) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((sum(orders_count) over (order by days_early)) * 1 AS HUGEINT) * 1)) * 1000000 + abs((CAST(((select count(*) from d)) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST(((select count(*) from d)) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.000001' AS DECIMAL(18,6)) AS DECIMAL(38,6)) END) as cumulative_share from g order by 1
