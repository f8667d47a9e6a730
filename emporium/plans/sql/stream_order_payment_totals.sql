-- Payment totals per order, as the stream ends.
-- DuckDB over the raw tables registered as views under their own names.
with stg_payments as (
  select order_id, payment_sequential, payment_type, payment_installments, payment_value from payments
)
select order_id, sum(payment_value) as total_payment_value, count(distinct payment_type) as payment_types_count, max(payment_installments) as payment_installments_max, count(*) as payment_transactions_count from stg_payments group by 1
