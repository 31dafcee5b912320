-- Complete web events, one row per event id: the latest copy, then the smallest values.
WITH cleaned AS (
    SELECT event_id, ts, user_id, NULLIF(LOWER(TRIM(event_type)), '') AS event_type, value, props
    FROM events
)
SELECT event_id, ts, user_id, event_type, value, props
FROM (SELECT * FROM cleaned
      QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ts DESC NULLS LAST, user_id NULLS LAST,
          event_type NULLS LAST, value NULLS LAST, props NULLS LAST) = 1)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
