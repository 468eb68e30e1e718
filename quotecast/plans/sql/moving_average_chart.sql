-- First, last, lowest and highest value of the price and both averages per pixel of a chart 1,200 wide.
WITH RECURSIVE p AS (
  SELECT id, base_currency, "timestamp", CAST(amount AS DOUBLE) AS price,
         row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp", id) AS rn
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
), e(base_currency, rn, ema) AS (
  SELECT base_currency, rn, price FROM p WHERE rn = 1
  UNION ALL
  SELECT p.base_currency, p.rn, p.price * (2.0 / 6.0) + e.ema * (1.0 - 2.0 / 6.0)
  FROM e JOIN p ON p.base_currency = e.base_currency AND p.rn = e.rn + 1
), r AS (
  SELECT p.base_currency, epoch_us(p."timestamp") AS us, p.rn, p.price, e.ema,
         CASE WHEN p.rn >= 5 THEN avg(p.price) OVER (PARTITION BY p.base_currency ORDER BY p.rn ROWS 4 PRECEDING) END AS sma
  FROM p JOIN e USING (base_currency, rn)
), b AS (
  SELECT *, min(us) OVER (PARTITION BY base_currency) AS t0, max(us) OVER (PARTITION BY base_currency) AS tn FROM r
), l AS (
  SELECT base_currency, rn, CASE WHEN tn = t0 THEN 0 ELSE least(1200 * (us - t0) // (tn - t0), 1199) END AS pixel,
         unnest(['price', 'sma', 'ema']) AS line, unnest([price, sma, ema]) AS value
  FROM b
)
SELECT base_currency, line, CAST(pixel AS INTEGER) AS pixel, arg_min(value, rn) AS first, arg_max(value, rn) AS last, min(value) AS low, max(value) AS high
FROM l WHERE value IS NOT NULL GROUP BY base_currency, line, pixel
