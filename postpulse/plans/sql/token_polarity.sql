-- token_polarity: DuckDB check of the job's result over the same tables.
WITH lex AS (
    SELECT word, max(polarity) AS polarity
    FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
          UNION ALL
          SELECT lower(word) AS word, -1 AS polarity FROM negative_words) w
    WHERE word IS NOT NULL
    GROUP BY word
),
t AS (
    SELECT id, CAST(unnest(generate_series(0, len(l) - 1)) AS INTEGER) AS pos, unnest(l) AS token
    FROM (SELECT id, string_split(rtrim(text, ' '), ' ') AS l FROM posts
          WHERE text = '' OR rtrim(text, ' ') <> '') x
)
SELECT t.id, t.pos, t.token, CAST(coalesce(l.polarity, 0) AS INTEGER) AS polarity
FROM t LEFT JOIN lex l ON t.token = l.word
