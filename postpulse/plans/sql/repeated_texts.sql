-- repeated_texts: DuckDB check of the job's result over the same tables.
SELECT text, count(*) AS copies, count(DISTINCT id) AS distinct_ids
FROM posts WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1
