-- Payment rows as staged.
-- DuckDB over the raw tables registered as views under their own names.
select order_id, payment_sequential, payment_type, payment_installments, payment_value from payments
