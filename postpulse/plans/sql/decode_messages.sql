-- decode_messages: DuckDB check of the job's result over the same tables.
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
)
SELECT topic, "partition", "offset", valid, id, date, name, text, retweets, country, hashtags FROM dm
