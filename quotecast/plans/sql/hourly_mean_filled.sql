-- Hourly means on a gap-free grid from each symbol's first to last non-empty hour.
WITH stamps AS (
  SELECT base_currency, epoch_us("timestamp") AS us, avg(CAST(amount AS DOUBLE)) AS price
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
  GROUP BY ALL
), bars AS (
  SELECT base_currency, us - us % 3600000000 AS hus, avg(price) AS price FROM stamps GROUP BY ALL
), spans AS (
  SELECT base_currency, min(hus) AS lo, max(hus) AS hi FROM bars GROUP BY ALL
), grid AS (
  SELECT base_currency, lo + unnest(range(0, (hi - lo) // 3600000000 + 1)) * 3600000000 AS gus FROM spans
)
SELECT g.base_currency, make_timestamp(g.gus) AS hour, b.price, b.hus <> g.gus AS filled
FROM grid g ASOF JOIN bars b ON g.base_currency = b.base_currency AND g.gus >= b.hus
