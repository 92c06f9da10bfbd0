-- sentiment_by_text: DuckDB check of the job's result over the same tables.
WITH lex AS (
    SELECT word, max(polarity) AS polarity
    FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
          UNION ALL
          SELECT lower(word) AS word, -1 AS polarity FROM negative_words) w
    WHERE word IS NOT NULL
    GROUP BY word
),
d AS (
    SELECT row_number() OVER () AS rid, text FROM (SELECT DISTINCT text FROM posts WHERE text IS NOT NULL) x
),
toks AS (
    SELECT rid, unnest(string_split(rtrim(text, ' '), ' ')) AS token
    FROM d WHERE text = '' OR rtrim(text, ' ') <> ''
)
SELECT d.text, CAST(sum(coalesce(l.polarity, 0)) AS DOUBLE) / count(*) AS score
FROM toks t JOIN d ON t.rid = d.rid LEFT JOIN lex l ON t.token = l.word
GROUP BY d.text
