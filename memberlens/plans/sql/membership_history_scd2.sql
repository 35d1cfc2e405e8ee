-- Runs of consecutive days per user and text pair, flagged when they reach the table's last day.
WITH d AS (SELECT DISTINCT user_id, register_dt, withdraw_dt, dt FROM member_status_daily WHERE user_id IS NOT NULL),
i AS (
    SELECT *, dt - (row_number() OVER (PARTITION BY user_id, register_dt, withdraw_dt ORDER BY dt))::INTEGER AS island FROM d
),
v AS (SELECT user_id, register_dt, withdraw_dt, min(dt) AS valid_from, max(dt) AS valid_to FROM i GROUP BY user_id, register_dt, withdraw_dt, island)
SELECT v.*, v.valid_to = (SELECT max(dt) FROM member_status_daily) AS is_current FROM v
