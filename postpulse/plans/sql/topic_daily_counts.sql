-- topic_daily_counts: DuckDB check of the job's result over the same tables.
WITH topics AS (
    SELECT DISTINCT topic FROM topic_terms WHERE topic IS NOT NULL
)
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, t.topic, count(*) AS posts,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = t.topic
                     AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term)))) AS hit_posts,
    CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = t.topic
                     AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term)))) AS DOUBLE)
        / count(*) AS share
FROM posts p, topics t GROUP BY 1, 2
