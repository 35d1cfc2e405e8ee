-- Monthly change in revenue by how accounts moved since the month before.
WITH parsed AS (
    SELECT dt, user_id, ingest_date,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT dt, user_id, register_dt, withdraw_dt, min(ingest_date) AS arrived
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
    GROUP BY ALL
),
paid AS (
    SELECT DISTINCT user_id, CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END AS dt, NULL AS purchase_id, 300 AS amount FROM m
    UNION ALL
    SELECT DISTINCT user_id, dt, purchase_id, payment_amount FROM purchase_daily
),
rev AS (
    SELECT user_id, date_trunc('month', dt)::DATE AS month, sum(amount) AS r
    FROM paid WHERE user_id IS NOT NULL GROUP BY ALL HAVING sum(amount) <> 0
),
months AS (SELECT DISTINCT month FROM rev WHERE month > (SELECT min(month) FROM rev)),
grid AS (
    SELECT u.user_id, months.month, u.first, coalesce(now.r, 0) AS r, coalesce(old.r, 0) AS p
    FROM months CROSS JOIN (SELECT user_id, min(month) AS first FROM rev GROUP BY user_id) u
    LEFT JOIN rev now ON now.user_id = u.user_id AND now.month = months.month
    LEFT JOIN rev old ON old.user_id = u.user_id AND old.month = months.month - INTERVAL 1 MONTH
)
SELECT month, CASE WHEN month = first THEN 'new' WHEN p = 0 THEN 'returning' WHEN r = 0 THEN 'lost' WHEN r > p THEN 'more' WHEN r < p THEN 'less' ELSE 'same' END AS movement,
       count(*) AS accounts, sum(r - p)::BIGINT AS change
FROM grid WHERE r <> 0 OR p <> 0 GROUP BY 1, 2
