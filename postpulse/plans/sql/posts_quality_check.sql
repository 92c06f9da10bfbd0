-- posts_quality_check: DuckDB check of the job's result over the same tables.
WITH c AS (
    SELECT
        count(*) AS "rows",
        count(*) FILTER (WHERE id IS NULL) AS null_id,
        count(*) FILTER (WHERE date IS NULL) AS null_date,
        count(*) FILTER (WHERE name IS NULL) AS null_name,
        count(*) FILTER (WHERE text IS NULL) AS null_text,
        count(*) FILTER (WHERE retweets IS NULL) AS null_retweets,
        count(*) FILTER (WHERE country IS NULL) AS null_country,
        count(*) FILTER (WHERE hashtags IS NULL) AS null_hashtags,
        count(*) FILTER (WHERE text IS NULL OR (text <> '' AND rtrim(text, ' ') = '')) AS no_tokens,
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM posts GROUP BY id HAVING count(*) > 1) r) AS repeated_id_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, date, name, text, retweets, country, hashtags FROM posts) d) AS duplicate_rows
    FROM posts
)
SELECT "check", CAST("rows" AS BIGINT) AS "rows" FROM c
UNPIVOT ("rows" FOR "check" IN ("rows", null_id, null_date, null_name, null_text, null_retweets, null_country,
                                null_hashtags, no_tokens, repeated_id_rows, duplicate_rows))
