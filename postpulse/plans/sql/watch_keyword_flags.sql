-- watch_keyword_flags: DuckDB check of the job's result over the same tables.
WITH kws AS (
    SELECT DISTINCT keyword FROM watch_keywords WHERE keyword IS NOT NULL
)
SELECT p.id, k.keyword,
    CASE WHEN coalesce(contains(lower(p.text), k.keyword), false)
           OR coalesce(contains(lower(p.hashtags), k.keyword), false) THEN 'SI' ELSE 'NO' END AS keyword_flag
FROM posts p, kws k
