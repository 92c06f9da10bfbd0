-- topic_keyword_matrix: DuckDB check of the job's result over the same tables.
WITH lex AS (
    SELECT word, max(polarity) AS polarity
    FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
          UNION ALL
          SELECT lower(word) AS word, -1 AS polarity FROM negative_words) w
    WHERE word IS NOT NULL
    GROUP BY word
),
p AS (
    SELECT row_number() OVER () AS rid, * FROM posts
),
toks AS (
    SELECT rid, unnest(string_split(rtrim(text, ' '), ' ')) AS token
    FROM p
    WHERE text = '' OR rtrim(text, ' ') <> ''
),
sc AS (
    SELECT t.rid, CAST(sum(coalesce(l.polarity, 0)) AS DOUBLE) / count(*) AS score
    FROM toks t LEFT JOIN lex l ON t.token = l.word
    GROUP BY t.rid
),
s AS (
    SELECT p.*, sc.score, sc.rid IS NOT NULL AS scored
    FROM p LEFT JOIN sc ON p.rid = sc.rid
),
topics AS (
    SELECT DISTINCT topic FROM topic_terms WHERE topic IS NOT NULL
),
kws AS (
    SELECT DISTINCT keyword FROM watch_keywords WHERE keyword IS NOT NULL
),
h AS (
    SELECT t.topic, k.keyword, s.scored, s.score,
        EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = t.topic
                AND (contains(lower(s.text), tt.term) OR contains(lower(s.hashtags), tt.term))) AS t_hit,
        (coalesce(contains(lower(s.text), k.keyword), false)
         OR coalesce(contains(lower(s.hashtags), k.keyword), false)) AS k_hit
    FROM s, topics t, kws k
)
SELECT topic, keyword, count(*) FILTER (WHERE t_hit AND k_hit) AS posts,
    avg(score) FILTER (WHERE t_hit AND k_hit AND scored) AS mean_score
FROM h GROUP BY topic, keyword
