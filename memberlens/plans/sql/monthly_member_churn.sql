-- Members of the month before, per cohort, and those of them who are no members any more.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END AS withdraw_dt
    FROM member_status_daily
),
m AS (
    SELECT DISTINCT user_id, date_trunc('month', dt)::DATE AS month, date_trunc('month', register_dt)::DATE AS cohort_month
    FROM parsed WHERE user_id IS NOT NULL AND coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
)
SELECT cohort_month, (month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS members_before,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM m n WHERE n.user_id = m.user_id AND n.month = (m.month + INTERVAL 1 MONTH)::DATE)) AS churned,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM m n WHERE n.user_id = m.user_id AND n.month = (m.month + INTERVAL 1 MONTH)::DATE)) / count(*)::DOUBLE AS churn_rate
FROM m WHERE (month + INTERVAL 1 MONTH)::DATE <= (SELECT max(dt) FROM member_status_daily)
GROUP BY 1, 2
