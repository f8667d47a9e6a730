-- Rows and columns of the nine raw tables.
-- DuckDB over the raw tables registered as views under their own names.
select 'shoppers' as source_name, count(*) as row_count, 5 as column_count, count(*) filter (where customer_id is null) as null_first_column from shoppers union all select 'purchases', count(*), 8, count(*) filter (where order_id is null) from purchases union all select 'order_items', count(*), 7, count(*) filter (where order_id is null) from order_items union all select 'payments', count(*), 5, count(*) filter (where order_id is null) from payments union all select 'reviews', count(*), 7, count(*) filter (where review_id is null) from reviews union all select 'products', count(*), 9, count(*) filter (where product_id is null) from products union all select 'category_translation', count(*), 2, count(*) filter (where product_category_name is null) from category_translation union all select 'merchants', count(*), 4, count(*) filter (where seller_id is null) from merchants union all select 'geolocation', count(*), 5, count(*) filter (where geolocation_zip_code_prefix is null) from geolocation
