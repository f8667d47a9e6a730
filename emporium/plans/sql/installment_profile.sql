-- Credit-card payments per installment count.
-- DuckDB over the raw tables registered as views under their own names.
with stg_payments as (
  select order_id, payment_sequential, payment_type, payment_installments, payment_value from payments
)
select payment_installments, count(*) as payment_rows, sum(payment_value) as amount, (CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (sum(payment_value)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((sum(payment_value)) * 100 AS HUGEINT) * 1)) * sign((CAST((count(*)) * 1 AS HUGEINT) * 100)) * ((2 * abs((CAST((sum(payment_value)) * 100 AS HUGEINT) * 1)) * 100 + abs((CAST((count(*)) * 1 AS HUGEINT) * 100))) // (2 * abs((CAST((count(*)) * 1 AS HUGEINT) * 100))))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(18,2)) AS DECIMAL(38,2)) END) as avg_amount, (CASE WHEN ((select count(*) from stg_payments where payment_type = 'credit_card')) IS NULL OR ((select count(*) from stg_payments where payment_type = 'credit_card')) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((count(*)) * 1 AS HUGEINT) * 1)) * sign((CAST(((select count(*) from stg_payments where payment_type = 'credit_card')) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((count(*)) * 1 AS HUGEINT) * 1)) * 10000 + abs((CAST(((select count(*) from stg_payments where payment_type = 'credit_card')) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST(((select count(*) from stg_payments where payment_type = 'credit_card')) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) AS DECIMAL(38,4)) END) as row_share from stg_payments where payment_type = 'credit_card' group by 1
