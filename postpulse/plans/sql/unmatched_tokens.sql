-- unmatched_tokens: DuckDB check of the job's result over the same tables.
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
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences
FROM (SELECT t.token, count(*) AS occurrences
      FROM toks t LEFT JOIN lex l ON t.token = l.word
      WHERE l.word IS NULL
      GROUP BY t.token) x
ORDER BY occurrences DESC, token
LIMIT 200
