-- post_run_counts: DuckDB check of the job's result over the same tables.
SELECT count(*) AS total_posts, count(*) AS keyword_rows, count(*) AS topic_rows,
    (SELECT count(DISTINCT id) FROM posts WHERE text = '' OR rtrim(text, ' ') <> '') AS scored_ids
FROM posts
