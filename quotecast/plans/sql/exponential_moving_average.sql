-- Recursive span-5 exponential moving average per symbol in (timestamp, id) order.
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
)
SELECT p.id, p.base_currency, timezone('UTC', p."timestamp") AS "timestamp", p.price, e.ema
FROM p JOIN e USING (base_currency, rn)
