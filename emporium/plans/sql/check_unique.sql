-- Order ids that occur more than once.
-- DuckDB over the raw tables registered as views under their own names.
with stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
)
select cast(order_id as varchar) as value, count(*) as occurrences from stg_orders where order_id is not null group by 1 having count(*) > 1
