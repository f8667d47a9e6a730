-- City spelling variants per state.
-- DuckDB over the raw tables registered as views under their own names.
with stg_customers as (
  select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state from shoppers
),
c as (select *, regexp_replace(trim(strip_accents(lower(customer_city)), ' 	
'), '\s+', ' ', 'g') as city_key from stg_customers where customer_city is not null) select customer_state, city_key, count(distinct customer_city) as raw_variants, count(*) as customer_records, count(distinct customer_unique_id) as people from c group by 1, 2
