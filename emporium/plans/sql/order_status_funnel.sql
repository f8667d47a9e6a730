-- Orders per status and purchase month.
-- DuckDB over the raw tables registered as views under their own names.
with stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
)
select cast(date_trunc('month', order_purchase_timestamp) as date) as metric_month, count(*) as total_orders, count(*) filter (where order_status = 'delivered') as delivered, count(*) filter (where order_status = 'shipped') as shipped, count(*) filter (where order_status = 'canceled') as canceled, count(*) filter (where order_status = 'unavailable') as unavailable, count(*) filter (where order_status = 'invoiced') as invoiced, count(*) filter (where order_status = 'processing') as processing, count(*) filter (where order_status = 'created') as created, count(*) filter (where order_status = 'approved') as approved, count(*) filter (where order_status is null or order_status not in ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')) as other_status from stg_orders group by 1 order by 1
