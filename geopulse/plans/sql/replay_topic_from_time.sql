-- Messages from each partition's first offset at or after 2024-04-01T00:00:00Z.
WITH s AS (
  SELECT "partition", min("offset") AS start_offset FROM topic_messages
  WHERE "timestamp" >= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY "partition"
)
SELECT m.seq, m."partition", m."offset", m."timestamp", decode(m.value) AS value
FROM topic_messages m JOIN s ON m."partition" = s."partition" AND m."offset" >= s.start_offset
