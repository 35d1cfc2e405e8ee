-- Member-days per activity month and cohort, with the cohort's previous month.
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
r AS (
    SELECT date_trunc('month', dt)::DATE AS month_dt, date_trunc('month', register_dt)::DATE AS month_register_dt, count(user_id) AS gold_uu
    FROM m GROUP BY 1, 2
)
SELECT month_dt, month_register_dt, gold_uu,
       CASE WHEN month_dt = month_register_dt THEN gold_uu
            ELSE lag(gold_uu) OVER (PARTITION BY month_register_dt ORDER BY month_dt) END AS lag_gold_uu
FROM r
