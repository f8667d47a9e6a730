-- Previous order and days since it for repeat orders.
-- DuckDB over the raw tables registered as views under their own names.
with stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
),
stg_customers as (
  select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state from shoppers
),
o as (select c.customer_unique_id, o.order_id, o.order_purchase_timestamp as ts from stg_orders o join stg_customers c on o.customer_id = c.customer_id where o.order_purchase_timestamp is not null), r as (select customer_unique_id, order_id, lag(order_id) over w as previous_order_id, row_number() over w as order_rank, date_diff('day', cast(lag(ts) over w as date), cast(ts as date)) as days_since_previous from o window w as (partition by customer_unique_id order by ts, order_id)) select customer_unique_id, order_id, previous_order_id, cast(order_rank as integer) as order_rank, cast(days_since_previous as integer) as days_since_previous from r where order_rank > 1
