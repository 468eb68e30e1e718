-- Five-row simple moving average per symbol in (timestamp, id) order.
WITH p AS (
  SELECT id, base_currency, "timestamp", CAST(amount AS DOUBLE) AS price
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
)
SELECT id, base_currency, timezone('UTC', "timestamp") AS "timestamp", price,
  CASE WHEN count(*) OVER w = 5 THEN avg(price) OVER w END AS sma
FROM p
WINDOW w AS (PARTITION BY base_currency ORDER BY "timestamp", id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
