-- lexicon_hits: DuckDB check of the job's result over the same tables.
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
SELECT l.word, CAST(l.polarity AS INTEGER) AS polarity, count(*) AS occurrences, count(DISTINCT t.rid) AS posts
FROM toks t JOIN lex l ON t.token = l.word
GROUP BY l.word, l.polarity
