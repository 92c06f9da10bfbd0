-- post_details: DuckDB check of the job's result over the same tables.
SELECT p.id, strftime(p.date AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') AS date, replace(replace(replace(p.text, ',', ' '), chr(10) || chr(13), ' '), chr(10), ' ') AS text, replace(replace(replace(p.name, ',', ' '), chr(10) || chr(13), ' '), chr(10), ' ') AS name, p.country, p.hashtags FROM posts p
