-- Runs of offsets that are absent between two messages of a topic partition.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
n AS (
  SELECT *, lead("offset") OVER w AS next_offset, lead("timestamp") OVER w AS next_time
  FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - "offset" - 1 AS missing,
       timezone('UTC', "timestamp") AS "before", timezone('UTC', next_time) AS "after"
FROM n WHERE next_offset > "offset" + 1
