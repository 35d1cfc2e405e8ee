-- Login days that no other follows for two weeks, of accounts that are members at the end of these.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (SELECT DISTINCT user_id, dt FROM parsed WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)),
logins AS (SELECT DISTINCT user_id, dt FROM segment_daily WHERE user_id IS NOT NULL),
followed AS (SELECT user_id, dt AS last_login_dt, lead(dt) OVER (PARTITION BY user_id ORDER BY dt) AS return_dt FROM logins)
SELECT user_id, last_login_dt, last_login_dt + 14 AS alert_dt, return_dt
FROM followed f
WHERE (return_dt IS NULL OR return_dt > last_login_dt + 14) AND EXISTS (SELECT 1 FROM m WHERE m.user_id = f.user_id AND m.dt = last_login_dt + 14)
