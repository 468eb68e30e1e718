-- Last collapsed price at or before each day from every symbol's first stamp.
WITH stamps AS (
  SELECT base_currency, epoch_us("timestamp") AS us, avg(CAST(amount AS DOUBLE)) AS price
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
  GROUP BY ALL
), spans AS (
  SELECT base_currency, min(us) AS t0, max(us) AS tn FROM stamps GROUP BY ALL
), grid AS (
  SELECT base_currency, t0 + unnest(range(0, (tn - t0) // 86400000000 + 1)) * 86400000000 AS gus FROM spans
)
SELECT g.base_currency, make_timestamp(g.gus) AS "timestamp", s.price
FROM grid g ASOF JOIN stamps s ON g.base_currency = s.base_currency AND g.gus >= s.us
