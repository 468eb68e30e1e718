-- Clean per-symbol price series: rows with a time, a symbol and a finite amount.
SELECT id, base_currency, timezone('UTC', "timestamp") AS "timestamp", CAST(amount AS DOUBLE) AS price
FROM price_ticks
WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
