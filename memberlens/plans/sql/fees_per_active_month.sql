-- One fee per user and billing date.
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
b AS (SELECT DISTINCT user_id, CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END AS date_pay FROM m)
SELECT user_id, date_pay, CASE WHEN user_id IS NOT NULL THEN 300 END::BIGINT AS payment FROM b
