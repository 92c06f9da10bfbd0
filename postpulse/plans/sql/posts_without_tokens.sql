-- posts_without_tokens: DuckDB check of the job's result over the same tables.
SELECT id, date, name, text, retweets, country, hashtags FROM posts
WHERE text IS NULL OR (text <> '' AND rtrim(text, ' ') = '')
