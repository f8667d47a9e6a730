-- Payments rolled up per order.
-- DuckDB over the raw tables registered as views under their own names.
with stg_payments as (
  select order_id, payment_sequential, payment_type, payment_installments, payment_value from payments
)
select order_id, sum(payment_value) as total_payment_value, count(distinct payment_type) as payment_types_count, max(payment_installments) as payment_installments_max, (select x.payment_type from stg_payments x where x.order_id is not distinct from g.order_id and x.payment_value is not null  order by x.payment_value desc, x.payment_sequential asc, x.payment_type desc nulls last limit 1) as primary_payment_type, count(*) as payment_transactions_count from stg_payments g group by order_id
