-- Failing-row counts of the fixed tick-table checks.
WITH ids AS (SELECT id, count(*) AS n FROM price_ticks WHERE id IS NOT NULL GROUP BY id)
SELECT 'null_id' AS "check", count(*) FILTER (WHERE id IS NULL) AS failing_rows FROM price_ticks
UNION ALL SELECT 'repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM ids
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM price_ticks
UNION ALL SELECT 'bad_amount', count(*) FILTER (WHERE amount IS NOT NULL AND NOT isfinite(amount)) FROM price_ticks
UNION ALL SELECT 'nonpositive_amount', count(*) FILTER (WHERE isfinite(amount) AND amount <= 0) FROM price_ticks
UNION ALL SELECT 'null_base', count(*) FILTER (WHERE base_currency IS NULL) FROM price_ticks
UNION ALL SELECT 'untidy_base', count(*) FILTER (WHERE base_currency <> upper(trim(base_currency))) FROM price_ticks
UNION ALL SELECT 'null_target', count(*) FILTER (WHERE target_currency IS NULL) FROM price_ticks
UNION ALL SELECT 'non_usd_target', count(*) FILTER (WHERE target_currency <> 'USD') FROM price_ticks
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM price_ticks
