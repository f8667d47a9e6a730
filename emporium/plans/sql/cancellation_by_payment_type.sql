-- Cancellation rates per payment method.
-- DuckDB over the raw tables registered as views under their own names.
with stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
),
stg_payments as (
  select order_id, payment_sequential, payment_type, payment_installments, payment_value from payments
),
p as (select distinct o.order_id, o.order_status, p.payment_type from stg_orders o left join stg_payments p on o.order_id = p.order_id) select payment_type, count(distinct order_id) as orders_count, count(distinct order_id) filter (where order_status = 'canceled') as canceled_count, count(distinct order_id) filter (where order_status = 'unavailable') as unavailable_count, (CASE WHEN (count(distinct order_id)) IS NULL OR (count(distinct order_id)) = 0 OR (count(distinct order_id) filter (where order_status = 'canceled')) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((count(distinct order_id) filter (where order_status = 'canceled')) * 1 AS HUGEINT) * 1)) * sign((CAST((count(distinct order_id)) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((count(distinct order_id) filter (where order_status = 'canceled')) * 1 AS HUGEINT) * 1)) * 10000 + abs((CAST((count(distinct order_id)) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST((count(distinct order_id)) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) AS DECIMAL(38,4)) END) as cancellation_rate from p group by 1
