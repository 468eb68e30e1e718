-- Requested VAR pairs at every stamp of the rarer symbol, with the other symbol's latest price of the last hour.
WITH pairs AS (
  SELECT DISTINCT symbol AS symbol_a, symbol_b FROM forecast_requests
  WHERE model = 'VAR' AND symbol IS NOT NULL AND symbol_b IS NOT NULL AND symbol <> symbol_b
), s AS (
  SELECT base_currency AS symbol, epoch_us("timestamp") AS us, avg(CAST(amount AS DOUBLE)) AS price FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
  GROUP BY ALL
), n AS (
  SELECT symbol, count(*) AS n FROM s GROUP BY symbol
), sized AS (
  SELECT p.symbol_a, p.symbol_b, (a.n, a.symbol) < (b.n, b.symbol) AS first_is_rare
  FROM pairs p JOIN n a ON a.symbol = p.symbol_a JOIN n b ON b.symbol = p.symbol_b
), points AS (
  SELECT z.*, s.us, s.price, CASE WHEN first_is_rare THEN symbol_b ELSE symbol_a END AS other
  FROM sized z JOIN s ON s.symbol = CASE WHEN first_is_rare THEN symbol_a ELSE symbol_b END
), joined AS (
  SELECT symbol_a, symbol_b, p.us, p.us - o.us AS age,
         CASE WHEN first_is_rare THEN p.price ELSE o.price END AS price_a, CASE WHEN first_is_rare THEN o.price ELSE p.price END AS price_b
  FROM points p ASOF JOIN s o ON o.symbol = p.other AND o.us <= p.us
)
SELECT symbol_a, symbol_b, make_timestamp(us) AS "timestamp", price_a, price_b,
       CASE WHEN price_b <> 0 THEN price_a / price_b END AS rate, age // 1000 AS age_ms
FROM joined WHERE age <= 3600000000
