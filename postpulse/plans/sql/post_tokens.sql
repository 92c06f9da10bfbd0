-- post_tokens: DuckDB check of the job's result over the same tables.
SELECT id, CAST(unnest(generate_series(0, len(l) - 1)) AS INTEGER) AS pos, unnest(l) AS token
FROM (SELECT id, string_split(rtrim(text, ' '), ' ') AS l FROM posts
      WHERE text = '' OR rtrim(text, ' ') <> '') x
