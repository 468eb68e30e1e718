-- Topic messages per UTC day and first validation failure ('ok' when usable).
WITH msg AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
  FROM topic_records GROUP BY ALL
), decoded AS (
  SELECT ts, value, CAST(decode(value) AS VARCHAR) AS raw FROM msg
), checked AS (
  SELECT ts, value, CASE WHEN json_valid(raw) THEN raw END AS txt FROM decoded
), parsed AS (
  SELECT ts, value, txt,
    coalesce(json_type(txt) = 'OBJECT', false) AS is_object,
    json_extract_string(txt, '$.data.amount') AS amount_text,
    json_extract_string(txt, '$.data.base') AS base,
    json_extract_string(txt, '$.data.currency') AS currency
  FROM checked
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
  CASE
    WHEN value IS NULL THEN 'no_value'
    WHEN NOT is_object THEN 'not_json'
    WHEN amount_text IS NULL THEN 'no_amount'
    WHEN TRY_CAST(amount_text AS FLOAT) IS NULL OR NOT isfinite(TRY_CAST(amount_text AS FLOAT)) THEN 'bad_amount'
    WHEN base IS NULL THEN 'no_base'
    WHEN currency IS NULL THEN 'no_currency'
    ELSE 'ok'
  END AS reject_reason,
  count(*) AS messages
FROM parsed
GROUP BY ALL
