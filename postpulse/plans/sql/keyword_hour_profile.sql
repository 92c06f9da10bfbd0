-- keyword_hour_profile: DuckDB check of the job's result over the same tables.
SELECT CAST(hour(date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS posts,
    count(*) FILTER (WHERE (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false))) AS keyword_posts,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = 'football' AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term)))) AS topic_posts
FROM posts p WHERE date IS NOT NULL GROUP BY 1
