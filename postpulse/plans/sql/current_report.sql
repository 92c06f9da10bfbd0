-- current_report: DuckDB check of the job's result over the same tables.
WITH raw AS (
    SELECT *, try(decode(value)) AS s FROM post_messages
),
js AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN CAST(s AS JSON) END AS j FROM raw
),
typed AS (
    SELECT *,
        json_type(j, '$.id') AS t_id, json_type(j, '$.date') AS t_date, json_type(j, '$.retweets') AS t_rt,
        json_type(j, '$.name') AS t_name, json_type(j, '$.text') AS t_text,
        json_type(j, '$.country') AS t_country, json_type(j, '$.hashtags') AS t_tags,
        json_extract_string(j, '$.date') AS v_date
    FROM js
),
checked AS (
    SELECT *,
        coalesce(
            j IS NOT NULL AND json_type(j) = 'OBJECT'
            AND t_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) IS NOT NULL
            AND (t_date IS NULL OR t_date = 'NULL'
                 OR (t_date = 'VARCHAR'
                     AND regexp_full_match(v_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})')
                     AND TRY_CAST(v_date AS TIMESTAMPTZ) IS NOT NULL))
            AND (t_rt IS NULL OR t_rt = 'NULL'
                 OR (t_rt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.retweets') AS INTEGER) IS NOT NULL))
            AND (t_name IS NULL OR t_name IN ('NULL', 'VARCHAR'))
            AND (t_text IS NULL OR t_text IN ('NULL', 'VARCHAR'))
            AND (t_country IS NULL OR t_country IN ('NULL', 'VARCHAR'))
            AND (t_tags IS NULL OR t_tags IN ('NULL', 'VARCHAR')),
            false) AS valid
    FROM typed
),
dm AS (
    SELECT key, value, topic, "partition", "offset", "timestamp", valid,
        CASE WHEN valid THEN CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
        CASE WHEN valid THEN TRY_CAST(v_date AS TIMESTAMPTZ) END AS date,
        CASE WHEN valid THEN json_extract_string(j, '$.name') END AS name,
        CASE WHEN valid THEN json_extract_string(j, '$.text') END AS text,
        CASE WHEN valid THEN CAST(json_extract_string(j, '$.retweets') AS INTEGER) END AS retweets,
        CASE WHEN valid THEN json_extract_string(j, '$.country') END AS country,
        CASE WHEN valid THEN json_extract_string(j, '$.hashtags') END AS hashtags
    FROM checked
),
merged AS (
    SELECT id, date, name, text, retweets, country, hashtags FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, ts DESC NULLS LAST, off DESC NULLS LAST,
                                     rt DESC NULLS LAST, date DESC NULLS LAST, name DESC NULLS LAST,
                                     text DESC NULLS LAST, retweets DESC NULLS LAST, country DESC NULLS LAST,
                                     hashtags DESC NULLS LAST) AS rn
        FROM (SELECT 1 AS src, "timestamp" AS ts, "offset" AS off, NULL::INTEGER AS rt,
                     id, date, name, text, retweets, country, hashtags
              FROM dm WHERE valid
              UNION ALL
              SELECT 0, NULL, NULL, retweets, id, date, name, text, retweets, country, hashtags FROM posts) u
    ) r WHERE rn = 1
),
lex AS (
    SELECT word, max(polarity) AS polarity
    FROM (SELECT lower(word) AS word, 1 AS polarity FROM positive_words
          UNION ALL
          SELECT lower(word) AS word, -1 AS polarity FROM negative_words) w
    WHERE word IS NOT NULL
    GROUP BY word
),
p AS (
    SELECT row_number() OVER () AS rid, * FROM merged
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
)
SELECT p.id, strftime(p.date AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') AS date, replace(replace(replace(p.text, ',', ' '), chr(10) || chr(13), ' '), chr(10), ' ') AS text, replace(replace(replace(p.name, ',', ' '), chr(10) || chr(13), ' '), chr(10), ' ') AS name, p.country, p.hashtags,
    CASE WHEN EXISTS (SELECT 1 FROM topic_terms tt WHERE tt.topic = 'football' AND (contains(lower(p.text), tt.term) OR contains(lower(p.hashtags), tt.term))) THEN 'SI' ELSE 'NO' END AS topic_flag,
    CASE WHEN (coalesce(contains(lower(p.text), 'manchester'), false) OR coalesce(contains(lower(p.hashtags), 'manchester'), false)) THEN 'SI' ELSE 'NO' END AS keyword_flag,
    sc.score
FROM p JOIN sc ON p.rid = sc.rid
