-- Seller dimension.
-- DuckDB over the raw tables registered as views under their own names.
with stg_sellers as (
  select seller_id, seller_zip_code_prefix, seller_city, seller_state from merchants
)
select md5(seller_id) as seller_key, * from stg_sellers
