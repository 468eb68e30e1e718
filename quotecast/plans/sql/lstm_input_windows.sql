-- Each symbol's latest ten clean prices, oldest first, with the latest stamp.
WITH p AS (
  SELECT base_currency, "timestamp", id, CAST(amount AS DOUBLE) AS price,
    row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp" DESC, id DESC) AS recency
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
)
SELECT base_currency, timezone('UTC', max("timestamp")) AS last_timestamp,
       list(price ORDER BY "timestamp", id) AS prices
FROM p WHERE recency <= 10
GROUP BY base_currency
HAVING count(*) = 10
