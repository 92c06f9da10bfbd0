-- most_negative_posts: DuckDB check of the job's result over the same tables.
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
)
SELECT CAST(row_number() OVER (ORDER BY sc.score ASC, p.id, p.text NULLS LAST, p.name NULLS LAST) AS INTEGER) AS rank,
    p.id, sc.score, p.text, p.name
FROM p JOIN sc ON p.rid = sc.rid
ORDER BY sc.score ASC, p.id, p.text NULLS LAST, p.name NULLS LAST
LIMIT 100
