-- Messages, redelivered copies and revised keys per location of the topic.
WITH m AS (SELECT decode(key) AS key, decode(value) AS value FROM topic_messages),
per_message AS (SELECT key, value, count(*) AS copies FROM m GROUP BY key, value),
per_key AS (SELECT key, sum(copies) AS messages, count(*) AS n_distinct FROM per_message GROUP BY key)
SELECT CASE WHEN regexp_full_match(key, '[0-9]{17,}') THEN TRY_CAST(substr(key, 15, 10) AS INTEGER) END AS location_id,
       sum(messages)::BIGINT AS messages, sum(n_distinct)::BIGINT AS distinct_messages,
       (sum(messages) - sum(n_distinct))::BIGINT AS redelivered, count(key) AS keys,
       sum(CASE WHEN key IS NOT NULL AND n_distinct > 1 THEN 1 ELSE 0 END)::BIGINT AS revised_keys
FROM per_key GROUP BY 1
