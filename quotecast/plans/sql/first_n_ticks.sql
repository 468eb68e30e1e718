-- The first ten stored rows of every symbol, amounts as stored.
SELECT id, base_currency, target_currency, "timestamp", amount, position FROM (
  SELECT id, base_currency, target_currency, timezone('UTC', "timestamp") AS "timestamp", amount,
    CAST(row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp", id) AS INTEGER) AS position
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL
) WHERE position <= 10
