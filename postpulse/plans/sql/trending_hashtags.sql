-- trending_hashtags: DuckDB check of the job's result over the same tables.
WITH tags AS (
    SELECT day, unnest(list_distinct(string_split_regex(tags, '[ ,]'))) AS hashtag
    FROM (SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, lower(hashtags) AS tags FROM posts WHERE date IS NOT NULL)
),
counts AS (
    SELECT day, hashtag, count(*) AS posts FROM tags WHERE hashtag <> '' GROUP BY day, hashtag
),
compared AS (
    SELECT c.day, c.hashtag, c.posts,
        CAST(coalesce((SELECT sum(b.posts) FROM counts b
                       WHERE b.hashtag = c.hashtag AND b.day BETWEEN c.day - 7 AND c.day - 1), 0) AS BIGINT) AS week_before
    FROM counts c
)
SELECT day, hashtag, posts, week_before,
    CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * posts - week_before DESC, hashtag) AS INTEGER) AS rank
FROM compared
