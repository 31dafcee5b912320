-- Users per date who viewed, who then clicked, and who then purchased.
WITH cleaned AS (
    SELECT event_id, ts, user_id, NULLIF(LOWER(TRIM(event_type)), '') AS event_type, value, props
    FROM events
), valid AS (
    SELECT *, ts::DATE AS event_date FROM (
        SELECT * FROM cleaned
        QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ts DESC NULLS LAST, user_id NULLS LAST,
            event_type NULLS LAST, value NULLS LAST, props NULLS LAST) = 1)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
), views AS (
    SELECT * FROM valid WHERE event_type = 'view'
), clicks AS (
    SELECT c.* FROM valid c WHERE event_type = 'click' AND EXISTS (
        SELECT 1 FROM views v WHERE v.user_id = c.user_id AND v.event_date = c.event_date AND v.ts < c.ts)
), purchases AS (
    SELECT p.* FROM valid p WHERE event_type = 'purchase' AND EXISTS (
        SELECT 1 FROM clicks c WHERE c.user_id = p.user_id AND c.event_date = p.event_date AND c.ts < p.ts)
), counted AS (
    SELECT event_date, COUNT(DISTINCT user_id) AS viewers,
           (SELECT COUNT(DISTINCT user_id) FROM clicks c WHERE c.event_date = v.event_date) AS clickers,
           (SELECT COUNT(DISTINCT user_id) FROM purchases p WHERE p.event_date = v.event_date) AS buyers
    FROM views v GROUP BY event_date
)
SELECT event_date, viewers, clickers, buyers, clickers / viewers AS click_rate, buyers / viewers AS purchase_rate
FROM counted
