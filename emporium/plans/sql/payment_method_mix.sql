-- Payments per month and method.
-- DuckDB over the raw tables registered as views under their own names.
with stg_payments as (
  select order_id, payment_sequential, payment_type, payment_installments, payment_value from payments
),
stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
),
p as (select p.*, cast(date_trunc('month', o.order_purchase_timestamp) as date) as metric_month from stg_payments p join stg_orders o on p.order_id = o.order_id), g as (select metric_month, payment_type, count(*) as payment_rows, count(distinct order_id) as orders_count, sum(payment_value) as amount, (CASE WHEN (count(payment_installments)) IS NULL OR (count(payment_installments)) = 0 OR (sum(payment_installments)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((sum(payment_installments)) * 1 AS HUGEINT) * 1)) * sign((CAST((count(payment_installments)) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((sum(payment_installments)) * 1 AS HUGEINT) * 1)) * 100 + abs((CAST((count(payment_installments)) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST((count(payment_installments)) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(18,2)) AS DECIMAL(38,2)) END) as avg_installments from p group by 1, 2) select metric_month, payment_type, payment_rows, orders_count, amount, (CASE WHEN (sum(amount) over (partition by metric_month)) IS NULL OR (sum(amount) over (partition by metric_month)) = 0 OR (amount) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((amount) * 100 AS HUGEINT) * 100)) * sign((CAST((sum(amount) over (partition by metric_month)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((amount) * 100 AS HUGEINT) * 100)) * 10000 + abs((CAST((sum(amount) over (partition by metric_month)) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((sum(amount) over (partition by metric_month)) * 100 AS HUGEINT) * 100))))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) AS DECIMAL(38,4)) END) as amount_share, avg_installments from g
