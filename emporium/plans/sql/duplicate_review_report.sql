-- Reused review ids.
-- DuckDB over the raw tables registered as views under their own names.
with stg_reviews as (
  select review_id, order_id, cast(round(cast(review_score as decimal(38,6))) as integer) as review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp from reviews
)
select review_id, count(*) as row_count, count(distinct order_id) as orders_count, count(distinct review_score) as distinct_scores, count(distinct (review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)) = 1 as identical_rows from stg_reviews where review_id is not null group by 1 having count(*) > 1
