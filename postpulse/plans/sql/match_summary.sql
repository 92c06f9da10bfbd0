-- match_summary: DuckDB check of the job's result over the same tables.
SELECT count(*) AS total_posts,
    count(*) FILTER (WHERE (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false))) AS keyword_posts,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = 'football' AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term)))) AS topic_posts,
    CAST(count(*) FILTER (WHERE (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false))) AS DOUBLE) / nullif(count(*), 0) AS keyword_share,
    CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = 'football' AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term)))) AS DOUBLE) / nullif(count(*), 0) AS topic_share
FROM posts p
