-- Web sessions per user: a gap of more than 30 minutes starts a new one.
WITH cleaned AS (
    SELECT event_id, ts, user_id, NULLIF(LOWER(TRIM(event_type)), '') AS event_type, value, props
    FROM events
), valid AS (
    SELECT * FROM (
        SELECT * FROM cleaned
        QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ts DESC NULLS LAST, user_id NULLS LAST,
            event_type NULLS LAST, value NULLS LAST, props NULLS LAST) = 1)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
), gaps AS (
    SELECT *, COALESCE(ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, TRUE) AS starts
    FROM valid
), numbered AS (
    SELECT *, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING)::BIGINT AS session_number
    FROM gaps
)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, session_number, COUNT(*) AS events,
       COUNT(*) FILTER (event_type = 'purchase') AS purchases, COUNT(*) FILTER (event_type = 'error') AS errors,
       (EPOCH_US(MAX(ts)) - EPOCH_US(MIN(ts))) / 1e6 AS duration_seconds
FROM numbered
GROUP BY user_id, session_number
