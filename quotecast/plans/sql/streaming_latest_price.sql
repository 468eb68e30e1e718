-- Each symbol's valid row with the greatest (timestamp, id).
SELECT base_currency, "timestamp", id, amount FROM (
  SELECT base_currency, timezone('UTC', "timestamp") AS "timestamp", id, CAST(amount AS DOUBLE) AS amount,
    row_number() OVER (PARTITION BY base_currency ORDER BY "timestamp" DESC, id DESC) AS r
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
) WHERE r = 1
