-- token_frequencies: DuckDB check of the job's result over the same tables.
WITH p AS (
    SELECT row_number() OVER () AS rid, * FROM posts
),
toks AS (
    SELECT rid, unnest(string_split(rtrim(text, ' '), ' ')) AS token
    FROM p
    WHERE text = '' OR rtrim(text, ' ') <> ''
)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS posts
FROM toks GROUP BY token
