-- Runs of consecutive member days per user.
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
d AS (SELECT user_id, dt, max(register_dt) AS register_dt FROM m WHERE user_id IS NOT NULL GROUP BY user_id, dt),
i AS (SELECT *, dt - (row_number() OVER (PARTITION BY user_id ORDER BY dt))::INTEGER AS island FROM d)
SELECT user_id, min(dt) AS spell_start, max(dt) AS spell_end, count(*) AS days, max(register_dt) AS register_dt
FROM i GROUP BY user_id, island
