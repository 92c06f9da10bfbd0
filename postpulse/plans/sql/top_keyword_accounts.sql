-- top_keyword_accounts: DuckDB check of the job's result over the same tables.
SELECT CAST(row_number() OVER (ORDER BY keyword_posts DESC, name) AS INTEGER) AS rank,
    name, keyword_posts, posts
FROM (SELECT name, count(*) FILTER (WHERE (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false))) AS keyword_posts, count(*) AS posts
      FROM posts p WHERE name IS NOT NULL GROUP BY name) x
WHERE keyword_posts > 0
ORDER BY keyword_posts DESC, name
LIMIT 20
