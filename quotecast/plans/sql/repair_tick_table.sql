-- Ticks with their symbol as listed, and whether they can be used.
WITH listed AS (
  SELECT DISTINCT symbol, lower(trim(symbol, E' \t\r\n')) AS plain FROM coin_universe
), sole AS (
  SELECT plain, min(symbol) AS symbol FROM listed GROUP BY plain HAVING count(*) = 1
), checked AS (
  SELECT t.*, sole.symbol AS renamed_to, CASE
      WHEN t."timestamp" IS NULL THEN 'no_timestamp'
      WHEN t.amount IS NULL OR NOT isfinite(t.amount) THEN 'bad_amount'
      WHEN t.base_currency IS NULL THEN 'no_symbol'
      WHEN t.base_currency IN (SELECT symbol FROM listed) THEN 'kept'
      WHEN sole.symbol IS NOT NULL THEN 'renamed'
      ELSE 'unlisted' END AS outcome
  FROM price_ticks t LEFT JOIN sole ON lower(trim(t.base_currency, E' \t\r\n')) = sole.plain
)
SELECT id, amount, CASE WHEN outcome = 'renamed' THEN renamed_to ELSE base_currency END AS base_currency,
       target_currency, timezone('UTC', "timestamp") AS "timestamp", outcome
FROM checked
