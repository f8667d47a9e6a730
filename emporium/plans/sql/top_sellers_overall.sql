-- Twenty sellers with the largest delivered GMV.
-- DuckDB over the raw tables registered as views under their own names.
with stg_items as (
  select order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value from order_items
),
stg_orders as (
  select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date from purchases
),
stg_sellers as (
  select seller_id, seller_zip_code_prefix, seller_city, seller_state from merchants
),
di as (select i.*, cast(date_trunc('month', o.order_purchase_timestamp) as date) as metric_month from stg_items i join stg_orders o on i.order_id = o.order_id where o.order_status = 'delivered'), s as (select seller_id, sum(price) + sum(freight_value) as gmv, count(*) as items_sold, count(distinct order_id) as orders_count, count(distinct metric_month) as active_months from di where seller_id is not null group by 1), r as (select *, row_number() over (order by gmv desc nulls last, seller_id asc) as seller_rank from s) select cast(r.seller_rank as integer) as seller_rank, r.seller_id, x.seller_city, x.seller_state, r.gmv, r.items_sold, r.orders_count, r.active_months, (CASE WHEN ((select sum(price) + sum(freight_value) from di)) IS NULL OR ((select sum(price) + sum(freight_value) from di)) = 0 OR (r.gmv) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((r.gmv) * 100 AS HUGEINT) * 100)) * sign((CAST(((select sum(price) + sum(freight_value) from di)) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST((r.gmv) * 100 AS HUGEINT) * 100)) * 10000 + abs((CAST(((select sum(price) + sum(freight_value) from di)) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST(((select sum(price) + sum(freight_value) from di)) * 100 AS HUGEINT) * 100))))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) AS DECIMAL(38,4)) END) as gmv_share from r left join stg_sellers x on r.seller_id = x.seller_id where r.seller_rank <= 20
