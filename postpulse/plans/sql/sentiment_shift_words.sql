-- sentiment_shift_words: DuckDB check of the job's result over the same tables.
WITH lex AS (
    SELECT word, max(polarity) AS polarity
    FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
          UNION ALL
          SELECT lower(word) AS word, -1 AS polarity FROM negative_words) w
    WHERE word IS NOT NULL
    GROUP BY word
),
toks AS (
    SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, unnest(string_split(rtrim(text, ' '), ' ')) AS token
    FROM posts
    WHERE date IS NOT NULL AND (text = '' OR rtrim(text, ' ') <> '')
),
days AS (
    SELECT day, count(*) AS n FROM toks GROUP BY day
),
totals AS (
    SELECT d.day, d.n, sum(b.n) AS n_before
    FROM days d JOIN days b ON b.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY d.day, d.n
),
words AS (
    SELECT day, token, count(*) AS n FROM toks WHERE token IN (SELECT word FROM lex) GROUP BY day, token
),
counted AS (
    SELECT t.day, w.token, t.n AS n_all, t.n_before,
        sum(CASE WHEN w.day = t.day THEN w.n ELSE 0 END) AS occurrences,
        sum(CASE WHEN w.day < t.day THEN w.n ELSE 0 END) AS week_before
    FROM totals t JOIN words w ON w.day BETWEEN t.day - 7 AND t.day
    GROUP BY t.day, w.token, t.n, t.n_before
)
SELECT c.day, l.word, CAST(l.polarity AS INTEGER) AS polarity, CAST(c.occurrences AS BIGINT) AS occurrences,
    CAST(c.week_before AS BIGINT) AS week_before,
    l.polarity * (c.occurrences / c.n_all - c.week_before / c.n_before) AS contribution
FROM counted c JOIN lex l ON c.token = l.word
