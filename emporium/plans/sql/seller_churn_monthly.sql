-- Active, new, retained and churned sellers per month.
-- DuckDB over the raw tables registered as views under their own names.
with stg_items as (
  select order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value from order_items
),
stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
),
di as (select i.*, cast(date_trunc('month', o.order_purchase_timestamp) as date) as metric_month from stg_items i join stg_orders o on i.order_id = o.order_id where o.order_status = 'delivered'), act as (select distinct metric_month, seller_id from di where seller_id is not null), months as (select cast(unnest(generate_series(min(metric_month), max(metric_month), interval 1 month)) as date) as metric_month from act), f as (select seller_id, min(metric_month) as fm from act group by 1) select m.metric_month, (select count(*) from act a where a.metric_month = m.metric_month) as active_sellers, (select count(*) from f where f.fm = m.metric_month) as new_sellers, (select count(*) from act a join act b on a.seller_id = b.seller_id and b.metric_month = a.metric_month - interval 1 month  where a.metric_month = m.metric_month) as retained_sellers, (select count(*) from act b where b.metric_month = m.metric_month - interval 1 month and not exists  (select 1 from act a where a.seller_id = b.seller_id and a.metric_month = m.metric_month)) as churned_sellers from months m order by 1
