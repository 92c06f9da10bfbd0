-- lexicon_conflicts: DuckDB check of the job's result over the same tables.
SELECT DISTINCT lower(word) AS word FROM positive_words WHERE word IS NOT NULL
INTERSECT
SELECT DISTINCT lower(word) AS word FROM negative_words WHERE word IS NOT NULL
