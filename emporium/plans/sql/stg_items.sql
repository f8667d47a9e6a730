-- Item rows as staged.
-- DuckDB over the raw tables registered as views under their own names.
select order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value from order_items
