-- Sellers as staged.
-- DuckDB over the raw tables registered as views under their own names.
select seller_id, seller_zip_code_prefix, seller_city, seller_state from merchants
