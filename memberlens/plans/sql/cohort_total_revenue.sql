-- Fees and member purchases per month and cohort, one member row per user-day.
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
kept AS (
    SELECT dt, user_id, register_dt, withdraw_dt FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, dt ORDER BY register_dt DESC NULLS LAST, withdraw_dt DESC NULLS LAST) AS rn
        FROM m
    ) WHERE rn = 1 AND user_id IS NOT NULL
),
fees AS (SELECT DISTINCT user_id, CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END AS date_pay, register_dt FROM kept),
t AS (
    SELECT dt, user_id, sum(payment_amount) AS total
    FROM purchase_daily WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-09' AND user_id IS NOT NULL
    GROUP BY dt, user_id
),
e AS (
    SELECT date_pay, register_dt, 300 AS amount FROM fees
    UNION ALL
    SELECT t.dt, kept.register_dt, t.total FROM t JOIN kept ON t.user_id = kept.user_id AND t.dt = kept.dt
),
r AS (
    SELECT date_trunc('month', date_pay)::DATE AS month_pay, date_trunc('month', register_dt)::DATE AS month_register, sum(amount)::BIGINT AS payment
    FROM e GROUP BY 1, 2
)
SELECT month_pay, month_register, payment,
       CASE WHEN month_pay = month_register THEN payment
            ELSE lag(payment) OVER (PARTITION BY month_register ORDER BY month_pay) END AS lag_payment
FROM r
