-- Monthly purchases and revenue by release bucket and buyer tier.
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
dp AS (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily),
p AS (
    SELECT dp.*, CASE WHEN date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) >= 0 AND date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) < 7 THEN 'in_7days' WHEN date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) >= 7 AND date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) < 30 THEN 'in_30days' WHEN date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) >= 30 AND date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) < 60 THEN 'in_60days' WHEN date_diff('day', CASE WHEN regexp_full_match(dp.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dp.release_date, '%Y-%m-%d')::DATE END, dp.dt) >= 60 THEN 'over_60days' ELSE 'else' END AS relese_period,
           CASE WHEN mk.user_id IS NOT NULL AND dp.payment_amount > 0 THEN 'gold-premier'
                WHEN mk.user_id IS NOT NULL THEN 'gold' ELSE 'free' END AS user_flag
    FROM dp LEFT JOIN mk ON dp.user_id = mk.user_id AND dp.dt = mk.dt
)
SELECT date_trunc('month', dt)::DATE AS month, relese_period, user_flag, count(*) AS purchases, coalesce(sum(payment_amount), 0)::BIGINT AS revenue
FROM p GROUP BY 1, 2, 3
