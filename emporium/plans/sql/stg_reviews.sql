-- Reviews with the score rounded half away from zero.
-- DuckDB over the raw tables registered as views under their own names.
select review_id, order_id, cast(round(cast(review_score as decimal(38,6))) as integer) as review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp from reviews
