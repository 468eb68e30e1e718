-- Request spacing and failure streaks per poll round and symbol.
WITH r AS (
  SELECT round_no, symbol, count(*) AS requests, min(timezone('UTC', requested_at)) AS requested_at,
         NOT bool_or(coalesce(status = 200 AND json_type(reply) = 'OBJECT'
           AND json_type(json_extract(reply, '$.data.amount')) <> 'NULL', false)) AS failed
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS reply FROM spot_replies) GROUP BY round_no, symbol
), g AS (
  SELECT *,
         epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER s AS symbol_us,
         epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY round_no ORDER BY requested_at, symbol) AS round_us,
         count(*) FILTER (NOT failed) OVER s AS successes
  FROM r WINDOW s AS (PARTITION BY symbol ORDER BY requested_at, round_no)
)
SELECT round_no, symbol, requests, requested_at, symbol_us // 1000 AS since_symbol_ms, round_us // 1000 AS since_request_ms, failed,
       count(*) FILTER (failed) OVER (PARTITION BY symbol, successes ORDER BY requested_at, round_no) AS failure_streak
FROM g
