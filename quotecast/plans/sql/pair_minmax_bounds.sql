-- Min-max bounds of both columns over each requested pair's exactly aligned rows.
WITH pairs AS (
  SELECT DISTINCT symbol AS symbol_a, symbol_b FROM forecast_requests
  WHERE model = 'VAR' AND symbol IS NOT NULL AND symbol_b IS NOT NULL AND symbol <> symbol_b
), p AS (
  SELECT id, base_currency, "timestamp", CAST(amount AS DOUBLE) AS price FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
)
SELECT pr.symbol_a, pr.symbol_b, min(a.price) AS min_a, max(a.price) AS max_a, min(b.price) AS min_b, max(b.price) AS max_b
FROM pairs pr
JOIN p a ON a.base_currency = pr.symbol_a
JOIN p b ON b.base_currency = pr.symbol_b AND b."timestamp" = a."timestamp"
GROUP BY pr.symbol_a, pr.symbol_b
