-- Per cohort: registrations, buyers and the lower median of days to first purchase.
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
regs AS (SELECT DISTINCT user_id, register_dt FROM m WHERE user_id IS NOT NULL),
firsts AS (
    SELECT m.user_id, m.register_dt, min(p.dt) AS first_dt
    FROM m JOIN purchase_daily p ON p.user_id = m.user_id AND p.dt = m.dt
    WHERE p.payment_amount > 0 AND m.dt >= m.register_dt
    GROUP BY m.user_id, m.register_dt
),
j AS (
    SELECT regs.register_dt, firsts.first_dt, date_diff('day', regs.register_dt, firsts.first_dt) AS days
    FROM regs LEFT JOIN firsts ON regs.user_id = firsts.user_id AND regs.register_dt IS NOT DISTINCT FROM firsts.register_dt
)
SELECT date_trunc('month', register_dt)::DATE AS cohort_month, count(*) AS registrations, count(first_dt) AS buyers,
       quantile_disc(days, 0.5)::BIGINT AS median_days
FROM j GROUP BY 1
