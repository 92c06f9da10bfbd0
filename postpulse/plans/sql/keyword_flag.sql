-- keyword_flag: DuckDB check of the job's result over the same tables.
SELECT id, CASE WHEN (coalesce(contains(lower(text), 'manchester'), false) OR coalesce(contains(lower(hashtags), 'manchester'), false)) THEN 'SI' ELSE 'NO' END AS keyword_flag FROM posts
