-- One tick per distinct message, its id a UUID-formatted MD5 of the message position.
WITH msg AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
  FROM topic_records GROUP BY ALL
), checked AS (
  SELECT *, CASE WHEN json_valid(CAST(decode(value) AS VARCHAR)) THEN CAST(decode(value) AS VARCHAR) END AS txt,
    md5(topic || chr(0) || CAST("partition" AS VARCHAR) || chr(0) || CAST("offset" AS VARCHAR)) AS h
  FROM msg
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
         || substr(h, 21, 12) AS id,
  TRY_CAST(json_extract_string(txt, '$.data.amount') AS FLOAT) AS amount,
  json_extract_string(txt, '$.data.base') AS base_currency,
  json_extract_string(txt, '$.data.currency') AS target_currency,
  timezone('UTC', ts) AS "timestamp"
FROM checked
