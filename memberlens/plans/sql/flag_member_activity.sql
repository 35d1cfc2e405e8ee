-- Daily action totals with the user's membership that day.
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
mk AS (SELECT DISTINCT user_id, dt FROM m WHERE user_id IS NOT NULL),
a AS (SELECT dt, action_type, user_id, sum(action_count)::BIGINT AS count_action FROM action_daily GROUP BY dt, action_type, user_id)
SELECT a.dt, a.action_type, a.user_id, a.count_action, CASE WHEN mk.user_id IS NOT NULL THEN 'gold' ELSE 'free' END AS user_flag
FROM a LEFT JOIN mk ON a.user_id = mk.user_id AND a.dt = mk.dt
