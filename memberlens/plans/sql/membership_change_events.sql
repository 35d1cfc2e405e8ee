-- Pairs added or removed between each user's consecutive snapshot days.
WITH pairs AS (SELECT DISTINCT user_id, dt, register_dt, withdraw_dt FROM member_status_daily WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT user_id, dt FROM pairs),
nb AS (SELECT user_id, dt, lag(dt) OVER (PARTITION BY user_id ORDER BY dt) AS prev_dt FROM days),
added AS (
    SELECT p.user_id, p.dt, p.register_dt, p.withdraw_dt, 'added' AS change
    FROM pairs p JOIN nb ON p.user_id = nb.user_id AND p.dt = nb.dt
    WHERE NOT EXISTS (
        SELECT 1 FROM pairs q WHERE q.user_id = p.user_id AND q.dt = nb.prev_dt
          AND q.register_dt IS NOT DISTINCT FROM p.register_dt AND q.withdraw_dt IS NOT DISTINCT FROM p.withdraw_dt
    )
),
removed AS (
    SELECT q.user_id, nb.dt, q.register_dt, q.withdraw_dt, 'removed' AS change
    FROM nb JOIN pairs q ON q.user_id = nb.user_id AND q.dt = nb.prev_dt
    WHERE NOT EXISTS (
        SELECT 1 FROM pairs p WHERE p.user_id = nb.user_id AND p.dt = nb.dt
          AND p.register_dt IS NOT DISTINCT FROM q.register_dt AND p.withdraw_dt IS NOT DISTINCT FROM q.withdraw_dt
    )
)
SELECT * FROM added UNION ALL SELECT * FROM removed
