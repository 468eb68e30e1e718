-- Clock-hour mean of per-stamp mean prices.
WITH stamps AS (
  SELECT base_currency, epoch_us("timestamp") AS us, avg(CAST(amount AS DOUBLE)) AS price
  FROM price_ticks
  WHERE "timestamp" IS NOT NULL AND base_currency IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
  GROUP BY ALL
)
SELECT base_currency, make_timestamp(us - us % 3600000000) AS hour, avg(price) AS price
FROM stamps
GROUP BY base_currency, us - us % 3600000000
