-- Typed snapshot lines (header lines dropped) with the first reason each is unusable.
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
)
SELECT id, amount, base_currency, target_currency, ts AS "timestamp",
  CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN amount IS NULL THEN 'no_amount'
       WHEN base_currency IS NULL THEN 'no_symbol' END AS reject_reason
FROM typed
