-- Per topic partition: messages, offsets, gaps, times and null payloads.
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_messages GROUP BY "partition"
