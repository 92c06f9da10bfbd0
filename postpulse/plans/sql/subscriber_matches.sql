-- subscriber_matches: DuckDB check of the job's result over the same tables.
WITH strings AS (
    SELECT DISTINCT id, lower(text) AS s FROM posts WHERE text IS NOT NULL
    UNION
    SELECT DISTINCT id, lower(hashtags) FROM posts WHERE hashtags IS NOT NULL
),
terms AS (
    SELECT DISTINCT term FROM term_subscriptions WHERE term IS NOT NULL
),
hits AS (
    SELECT DISTINCT id, term FROM strings JOIN terms ON contains(s, term)
)
SELECT t.subscriber, h.id, count(*) AS terms
FROM hits h JOIN (SELECT DISTINCT subscriber, term FROM term_subscriptions WHERE subscriber IS NOT NULL) t ON t.term = h.term
GROUP BY t.subscriber, h.id
