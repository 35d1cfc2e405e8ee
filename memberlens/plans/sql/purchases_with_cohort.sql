-- Member purchase totals per registration in force that day.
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
t AS (SELECT dt, user_id, sum(payment_amount) AS total FROM purchase_daily WHERE user_id IS NOT NULL GROUP BY dt, user_id),
r AS (SELECT DISTINCT user_id, dt, register_dt FROM m)
SELECT t.dt, t.user_id, r.register_dt, date_trunc('month', r.register_dt)::DATE AS month_register, t.total::BIGINT AS payment
FROM t JOIN r ON t.user_id = r.user_id AND t.dt = r.dt
