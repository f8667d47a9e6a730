-- One record per person, from the latest purchase.
-- DuckDB over the raw tables registered as views under their own names.
with stg_customers as (
  select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state from shoppers
),
stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
)
select customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state from (select c.*, row_number() over (partition by c.customer_unique_id order by o.order_purchase_timestamp desc nulls last, c.customer_id desc nulls last, c.customer_zip_code_prefix desc nulls last, c.customer_city desc nulls last, c.customer_state desc nulls last) as rn from stg_customers c left join stg_orders o on c.customer_id = o.customer_id) where rn = 1
