-- Last ten rows per symbol with five-row SMA and span-5 EMA over the full history.
WITH RECURSIVE p AS (
  SELECT id, base_currency, "timestamp", CAST(amount AS DOUBLE) AS price,
         row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp", id) AS rn,
         row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp" DESC, id DESC) AS recency,
         CASE WHEN count(*) OVER w = 5 THEN avg(CAST(amount AS DOUBLE)) OVER w END AS sma
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
  WINDOW w AS (PARTITION BY base_currency ORDER BY "timestamp", id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
), e(base_currency, rn, ema) AS (
  SELECT base_currency, rn, price FROM p WHERE rn = 1
  UNION ALL
  SELECT p.base_currency, p.rn, p.price * (2.0 / 6.0) + e.ema * (1.0 - 2.0 / 6.0)
  FROM e JOIN p ON p.base_currency = e.base_currency AND p.rn = e.rn + 1
)
SELECT p.base_currency, p.id, timezone('UTC', p."timestamp") AS "timestamp", p.price, p.sma, e.ema,
       CAST(p.recency AS INTEGER) AS recency
FROM p JOIN e USING (base_currency, rn)
WHERE p.recency <= 10
