-- details_topic_join: DuckDB check of the job's result over the same tables.
WITH f AS (
    SELECT id, CASE WHEN EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = 'football' AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term))) THEN 'SI' ELSE 'NO' END AS topic_flag, CASE WHEN (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false)) THEN 'SI' ELSE 'NO' END AS keyword_flag FROM posts p
)
SELECT p.id, strftime(p.date AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') AS date, replace(replace(replace(p.text, ',', ' '), chr(10) || chr(13), ' '), chr(10), ' ') AS text, replace(replace(replace(p.name, ',', ' '), chr(10) || chr(13), ' '), chr(10), ' ') AS name, p.country, p.hashtags, f.topic_flag
FROM posts p JOIN f ON p.id = f.id
