-- Gaps of more than an hour between consecutive distinct valid stamps of a symbol.
WITH s AS (
  SELECT DISTINCT base_currency, "timestamp"
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
), l AS (
  SELECT base_currency, lag("timestamp") OVER (PARTITION BY base_currency ORDER BY "timestamp") AS gap_start,
         "timestamp" AS gap_end FROM s
)
SELECT base_currency, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM l
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
