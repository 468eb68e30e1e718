-- Mean price and tick count per symbol and stamp.
SELECT base_currency, timezone('UTC', "timestamp") AS "timestamp", avg(CAST(amount AS DOUBLE)) AS price, count(*) AS ticks
FROM price_ticks
WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
GROUP BY base_currency, "timestamp"
