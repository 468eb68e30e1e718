-- Requested VAR pairs on the clock hours both symbols trade, with hourly mean-of-means prices.
WITH pairs AS (
  SELECT DISTINCT symbol AS symbol_a, symbol_b FROM forecast_requests
  WHERE model = 'VAR' AND symbol IS NOT NULL AND symbol_b IS NOT NULL AND symbol <> symbol_b
), stamps AS (
  SELECT base_currency, epoch_us("timestamp") AS us, avg(CAST(amount AS DOUBLE)) AS price
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
  GROUP BY ALL
), bars AS (
  SELECT base_currency, us - us % 3600000000 AS hus, avg(price) AS price FROM stamps GROUP BY ALL
)
SELECT pr.symbol_a, pr.symbol_b, make_timestamp(a.hus) AS hour, a.price AS price_a, b.price AS price_b
FROM pairs pr
JOIN bars a ON a.base_currency = pr.symbol_a
JOIN bars b ON b.base_currency = pr.symbol_b AND b.hus = a.hus
