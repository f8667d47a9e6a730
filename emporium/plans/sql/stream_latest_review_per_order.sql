-- Latest review per order, as the stream ends.
-- DuckDB over the raw tables registered as views under their own names.
with stg_reviews as (
  select review_id, order_id, cast(round(cast(review_score as decimal(38,6))) as integer) as review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp from reviews
)
select order_id, review_id, review_score, review_creation_date, review_answer_timestamp from (select *, row_number() over (partition by order_id order by review_creation_date desc nulls last, review_answer_timestamp desc nulls last, review_id desc nulls last, review_score desc nulls last) as rn from stg_reviews where order_id is not null) where rn = 1
