-- Price-poll requests that produced no envelope, with the reason.
SELECT reply_id, round_no, symbol, requested_at, status, reason FROM (
  SELECT reply_id, round_no, symbol, timezone('UTC', requested_at) AS requested_at, status,
    CASE
      WHEN status IS NULL THEN 'timeout'
      WHEN status <> 200 THEN 'http_error'
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'no_amount'
      WHEN json_extract(body, '$.data.amount') IS NULL
        OR json_type(json_extract(body, '$.data.amount')) = 'NULL' THEN 'no_amount'
    END AS reason
  FROM spot_replies
) WHERE reason IS NOT NULL
