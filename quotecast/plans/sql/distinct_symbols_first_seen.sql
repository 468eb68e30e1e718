-- Symbols ranked by first appearance, ties by symbol text.
SELECT base_currency, timezone('UTC', first_seen) AS first_seen, ticks,
       CAST(row_number() OVER (ORDER BY first_seen, base_currency) AS INTEGER) AS position
FROM (
  SELECT base_currency, min("timestamp") AS first_seen, count(*) AS ticks
  FROM price_ticks
  WHERE base_currency IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY base_currency
)
