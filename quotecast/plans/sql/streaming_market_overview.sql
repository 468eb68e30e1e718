-- Each symbol's latest price and its change, high, low and ticks over the 24 hours before the newest tick of all.
WITH prices AS (
  SELECT base_currency, timezone('UTC', "timestamp") AS t, id, CAST(amount AS DOUBLE) AS price FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
), bounds AS (SELECT max(t) - INTERVAL 24 HOUR AS cut FROM prices)
SELECT base_currency, max(t) AS last_timestamp, last(price ORDER BY t, id) AS last_price,
  last(price ORDER BY t, id) / nullif(last(price ORDER BY t, id) FILTER (WHERE t <= cut), 0) - 1 AS change,
  max(price) FILTER (WHERE t > cut) AS high, min(price) FILTER (WHERE t > cut) AS low, count(*) FILTER (WHERE t > cut) AS ticks
FROM prices, bounds GROUP BY base_currency
