-- Every distinct message position with its bytes and UTC day.
SELECT topic, "partition", "offset", any_value("key") AS "key", any_value(value) AS value,
       timezone('UTC', any_value("timestamp")) AS "timestamp",
       CAST(timezone('UTC', any_value("timestamp")) AS DATE) AS day
FROM topic_records
GROUP BY topic, "partition", "offset"
