-- Staged reviews without a score.
-- DuckDB over the raw tables registered as views under their own names.
with stg_reviews as (
  select review_id, order_id, cast(round(cast(review_score as decimal(38,6))) as integer) as review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp from reviews
)
select * from stg_reviews where review_score is null
