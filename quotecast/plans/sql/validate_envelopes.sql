-- Every distinct topic message decoded, with the first reason it is unusable.
WITH msg AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
  FROM topic_records GROUP BY ALL
), checked AS (
  SELECT *, CASE WHEN json_valid(CAST(decode(value) AS VARCHAR)) THEN CAST(decode(value) AS VARCHAR) END AS txt
  FROM msg
), parsed AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS is_object,
    json_extract_string(txt, '$.data.amount') AS amount_text,
    json_extract_string(txt, '$.data.base') AS base_currency,
    json_extract_string(txt, '$.data.currency') AS target_currency
  FROM checked
)
SELECT topic, "partition", "offset", timezone('UTC', ts) AS "timestamp",
  TRY_CAST(amount_text AS FLOAT) AS amount, base_currency, target_currency,
  CASE
    WHEN value IS NULL THEN 'no_value'
    WHEN NOT is_object THEN 'not_json'
    WHEN amount_text IS NULL THEN 'no_amount'
    WHEN TRY_CAST(amount_text AS FLOAT) IS NULL OR NOT isfinite(TRY_CAST(amount_text AS FLOAT)) THEN 'bad_amount'
    WHEN base_currency IS NULL THEN 'no_base'
    WHEN target_currency IS NULL THEN 'no_currency'
  END AS reject_reason
FROM parsed
