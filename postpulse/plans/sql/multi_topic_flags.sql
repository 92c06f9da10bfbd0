-- multi_topic_flags: DuckDB check of the job's result over the same tables.
WITH topics AS (
    SELECT DISTINCT topic FROM topic_terms WHERE topic IS NOT NULL
)
SELECT p.id, t.topic,
    CASE WHEN EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = t.topic
                      AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term)))
         THEN 'SI' ELSE 'NO' END AS topic_flag
FROM posts p, topics t
