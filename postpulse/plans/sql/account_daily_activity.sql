-- account_daily_activity: DuckDB check of the job's result over the same tables.
WITH lex AS (
    SELECT word, max(polarity) AS polarity
    FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
          UNION ALL
          SELECT lower(word) AS word, -1 AS polarity FROM negative_words) w
    WHERE word IS NOT NULL
    GROUP BY word
),
p AS (
    SELECT row_number() OVER () AS rid, * FROM posts
),
toks AS (
    SELECT rid, unnest(string_split(rtrim(text, ' '), ' ')) AS token
    FROM p
    WHERE text = '' OR rtrim(text, ' ') <> ''
),
sc AS (
    SELECT t.rid, CAST(sum(coalesce(l.polarity, 0)) AS DOUBLE) / count(*) AS score
    FROM toks t LEFT JOIN lex l ON t.token = l.word
    GROUP BY t.rid
),
s AS (
    SELECT p.*, sc.score, sc.rid IS NOT NULL AS scored
    FROM p LEFT JOIN sc ON p.rid = sc.rid
)
SELECT name, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
    count(*) FILTER (WHERE (coalesce(contains(lower(s.text), 'manchester'), false) OR coalesce(contains(lower(s.hashtags), 'manchester'), false))) AS keyword_posts,
    count(*) FILTER (WHERE scored) AS scored_posts, avg(score) AS mean_score
FROM s GROUP BY 1, 2
