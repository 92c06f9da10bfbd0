-- duplicate_ids: DuckDB check of the job's result over the same tables.
SELECT id, sum(c) AS rows, count(*) AS versions
FROM (SELECT id, date, name, text, retweets, country, hashtags, count(*) AS c FROM posts GROUP BY ALL) x
GROUP BY id HAVING sum(c) > 1
