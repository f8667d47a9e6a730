-- Customer records as staged.
-- DuckDB over the raw tables registered as views under their own names.
select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state from shoppers
