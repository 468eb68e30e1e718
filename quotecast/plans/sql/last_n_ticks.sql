-- The latest 500 clean rows of every symbol.
SELECT id, base_currency, "timestamp", price, recency FROM (
  SELECT id, base_currency, timezone('UTC', "timestamp") AS "timestamp", CAST(amount AS DOUBLE) AS price,
    CAST(row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS recency
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
) WHERE recency <= 500
