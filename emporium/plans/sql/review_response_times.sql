-- Reviews answered per month and hours to answer.
-- DuckDB over the raw tables registered as views under their own names.
with stg_reviews as (
  select review_id, order_id, cast(round(cast(review_score as decimal(38,6))) as integer) as review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp from reviews
),
r as (select cast(date_trunc('month', review_creation_date) as date) as review_month, review_answer_timestamp, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) as us from stg_reviews where review_creation_date is not null) select review_month, count(*) as reviews_count, count(review_answer_timestamp) as answered_count, (CASE WHEN (count(us) * 3600000000) IS NULL OR (count(us) * 3600000000) = 0 OR (sum(us)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((sum(us)) * 1 AS HUGEINT) * 1)) * sign((CAST((count(us) * 3600000000) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((sum(us)) * 1 AS HUGEINT) * 1)) * 100 + abs((CAST((count(us) * 3600000000) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST((count(us) * 3600000000) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(18,2)) AS DECIMAL(38,2)) END) as avg_response_hours, (CASE WHEN (3600000000) IS NULL OR (3600000000) = 0 OR (max(us)) IS NULL THEN NULL ELSE CAST(CAST((sign((CAST((max(us)) * 1 AS HUGEINT) * 1)) * sign((CAST((3600000000) * 1 AS HUGEINT) * 1)) * ((2 * abs((CAST((max(us)) * 1 AS HUGEINT) * 1)) * 100 + abs((CAST((3600000000) * 1 AS HUGEINT) * 1))) // (2 * abs((CAST((3600000000) * 1 AS HUGEINT) * 1))))) AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(18,2)) AS DECIMAL(38,2)) END) as max_response_hours from r group by 1 order by 1
