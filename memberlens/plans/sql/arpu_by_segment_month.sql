-- Monthly fees plus purchases per member, by each member's commonest segment.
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
lc AS (
    SELECT s.user_id, date_trunc('month', s.dt)::DATE AS month, CASE WHEN s.user_cluster IS NULL THEN '0_NO_LOGIN_GOLD' WHEN s.user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN s.user_cluster ELSE 'else' END AS label, count(*) AS n
    FROM segment_daily s JOIN mk ON s.user_id = mk.user_id AND s.dt = mk.dt
    GROUP BY 1, 2, 3
),
top AS (
    SELECT user_id, month, label AS segment FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, month ORDER BY n DESC, label ASC) AS rn FROM lc
    ) WHERE rn = 1
),
fees AS (
    SELECT user_id, month, 300 * count(*) AS fees FROM (
        SELECT DISTINCT user_id, date_trunc('month', dt)::DATE AS month, CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END AS date_pay FROM m WHERE user_id IS NOT NULL
    ) GROUP BY 1, 2
),
bought AS (
    SELECT dp.user_id, date_trunc('month', dp.dt)::DATE AS month, sum(dp.payment_amount) AS purchases
    FROM dp JOIN mk ON dp.user_id = mk.user_id AND dp.dt = mk.dt GROUP BY 1, 2
),
u AS (
    SELECT fees.month, coalesce(top.segment, '0_NO_LOGIN_GOLD') AS segment, fees.fees, bought.purchases
    FROM fees
    LEFT JOIN top ON fees.user_id = top.user_id AND fees.month = top.month
    LEFT JOIN bought ON fees.user_id = bought.user_id AND fees.month = bought.month
)
SELECT month, segment, count(*) AS members, sum(fees)::BIGINT AS fee_revenue,
       coalesce(sum(purchases), 0)::BIGINT AS purchase_revenue,
       ((sum(fees) + coalesce(sum(purchases), 0)) / count(*))::DOUBLE AS arpu
FROM u GROUP BY month, segment
