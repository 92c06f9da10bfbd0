-- keyword_daily_counts: DuckDB check of the job's result over the same tables.
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts, count(*) FILTER (WHERE (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false))) AS keyword_posts,
    CAST(count(*) FILTER (WHERE (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false))) AS DOUBLE) / count(*) AS keyword_share
FROM posts p GROUP BY 1
