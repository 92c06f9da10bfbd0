-- topic_flag: DuckDB check of the job's result over the same tables.
SELECT p.id, CASE WHEN EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = 'football' AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term))) THEN 'SI' ELSE 'NO' END AS topic_flag FROM posts p
