-- Every requested VAR pair with its exact-match row count and status.
WITH pairs AS (
  SELECT DISTINCT symbol AS symbol_a, symbol_b FROM forecast_requests
  WHERE model = 'VAR' AND symbol IS NOT NULL AND symbol_b IS NOT NULL
), p AS (
  SELECT base_currency, "timestamp" FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
), m AS (
  SELECT pr.symbol_a, pr.symbol_b, count(*) AS n
  FROM pairs pr
  JOIN p a ON a.base_currency = pr.symbol_a
  JOIN p b ON b.base_currency = pr.symbol_b AND b."timestamp" = a."timestamp"
  WHERE pr.symbol_a <> pr.symbol_b
  GROUP BY ALL
)
SELECT pr.symbol_a, pr.symbol_b,
  CASE WHEN pr.symbol_a = pr.symbol_b THEN 0 ELSE coalesce(m.n, 0) END AS "rows",
  CASE WHEN pr.symbol_a = pr.symbol_b THEN 'same_symbol'
       WHEN coalesce(m.n, 0) = 0 THEN 'no_overlap'
       WHEN m.n < 16 THEN 'too_short' ELSE 'ok' END AS status
FROM pairs pr LEFT JOIN m USING (symbol_a, symbol_b)
