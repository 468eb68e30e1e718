-- The tick table after upserting each id's latest usable snapshot row.
WITH body AS (
  SELECT * FROM tick_export
  WHERE NOT coalesce(id = 'id' AND "timestamp" = 'timestamp', false)
), typed AS (
  SELECT id, base_currency, target_currency,
    CASE WHEN isfinite(TRY_CAST(amount AS DOUBLE)) THEN TRY_CAST(amount AS DOUBLE) END AS amount,
    CASE
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
        THEN TRY_CAST(replace(replace("timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\+00:00')
        THEN TRY_CAST(left("timestamp", 26) AS TIMESTAMP)
      WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN TRY_CAST("timestamp" AS TIMESTAMP)
    END AS ts
  FROM body
), snap AS (
  SELECT id, CAST(amount AS FLOAT) AS amount, base_currency, target_currency, ts AS "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, amount DESC, base_currency DESC, target_currency DESC NULLS LAST) AS r
    FROM typed WHERE ts IS NOT NULL AND amount IS NOT NULL AND base_currency IS NOT NULL
  ) WHERE r = 1
)
SELECT * FROM snap
UNION ALL
SELECT id, amount, base_currency, target_currency, timezone('UTC', "timestamp")
FROM price_ticks WHERE id NOT IN (SELECT id FROM snap)
