-- dedupe_posts: DuckDB check of the job's result over the same tables.
SELECT DISTINCT id, date, name, text, retweets, country, hashtags FROM posts
