-- Pauses of more than 90 seconds between neighbouring times at which feed lines were received.
WITH times AS (SELECT DISTINCT received_at AS t FROM feed_lines),
pairs AS (SELECT lag(t) OVER (ORDER BY t) AS silent_from, t AS silent_to FROM times)
SELECT silent_from, silent_to, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS seconds
FROM pairs WHERE epoch_us(silent_to) - epoch_us(silent_from) > 90000000
