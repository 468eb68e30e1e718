-- The snapshot read back equals the tick table row for row.
SELECT id, amount, base_currency, target_currency, timezone('UTC', "timestamp") AS "timestamp" FROM price_ticks
