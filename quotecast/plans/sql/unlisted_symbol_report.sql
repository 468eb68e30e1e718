-- Traded symbols absent, as exact text, from the configured universe.
SELECT base_currency, count(*) AS ticks, timezone('UTC', min("timestamp")) AS first_seen,
       timezone('UTC', max("timestamp")) AS last_seen
FROM price_ticks
WHERE base_currency IS NOT NULL
  AND base_currency NOT IN (SELECT symbol FROM coin_universe WHERE symbol IS NOT NULL)
GROUP BY base_currency
