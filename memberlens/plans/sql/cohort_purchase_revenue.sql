-- Member purchase totals joined twice to member rows (k*k*T), per month and cohort.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END AS withdraw_dt
    FROM member_status_daily
    WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-31'
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt, withdraw_dt
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
t AS (
    SELECT dt, user_id, sum(payment_amount) AS total
    FROM purchase_daily WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-09' AND user_id IS NOT NULL
    GROUP BY dt, user_id
),
once AS (SELECT t.dt, t.user_id, t.total FROM t JOIN m ON t.user_id = m.user_id AND t.dt = m.dt),
twice AS (SELECT once.dt, once.total, m.register_dt FROM once JOIN m ON once.user_id = m.user_id AND once.dt = m.dt),
r AS (
    SELECT date_trunc('month', dt)::DATE AS month_pay, date_trunc('month', register_dt)::DATE AS month_register, sum(total)::BIGINT AS payment
    FROM twice GROUP BY 1, 2
)
SELECT month_pay, month_register, payment,
       CASE WHEN month_pay = month_register THEN payment
            ELSE lag(payment) OVER (PARTITION BY month_pay ORDER BY month_register NULLS FIRST) END AS lag_payment
FROM r
