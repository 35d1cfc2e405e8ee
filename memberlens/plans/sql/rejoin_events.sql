-- Registrations after a user's first, with the previous one and the gap.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt, withdraw_dt
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
r AS (
    SELECT user_id, register_dt, min(dt) AS first_member_dt, max(dt) AS last_member_dt
    FROM m WHERE user_id IS NOT NULL AND register_dt IS NOT NULL GROUP BY user_id, register_dt
)
SELECT a.user_id, a.register_dt,
       (SELECT max(b.register_dt) FROM r b WHERE b.user_id = a.user_id AND b.register_dt < a.register_dt) AS previous_register_dt,
       a.first_member_dt,
       date_diff('day', (SELECT max(b.last_member_dt) FROM r b WHERE b.user_id = a.user_id AND b.register_dt < a.register_dt), a.first_member_dt)::BIGINT AS gap_days
FROM r a
WHERE EXISTS (SELECT 1 FROM r b WHERE b.user_id = a.user_id AND b.register_dt < a.register_dt)
