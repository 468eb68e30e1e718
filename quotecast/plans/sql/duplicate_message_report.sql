-- Per UTC day: rows, distinct messages, archive copies and producer resends.
WITH msg AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value(value) AS value, any_value("timestamp") AS ts
  FROM topic_records GROUP BY ALL
), days AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, sum(n) AS "rows", count(*) AS messages FROM msg GROUP BY ALL
), resends AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, sum(k - 1) AS resent FROM (
    SELECT value, ts, count(*) AS k FROM msg WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY ALL
)
SELECT d.day, CAST(d."rows" AS BIGINT) AS "rows", d.messages, CAST(d."rows" - d.messages AS BIGINT) AS copies,
       CAST(coalesce(r.resent, 0) AS BIGINT) AS resent
FROM days d LEFT JOIN resends r USING (day)
