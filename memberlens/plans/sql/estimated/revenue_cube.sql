-- Revenue and exact numbers of payers for every subtotal of month, tier and segment.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt
    FROM parsed
    WHERE user_id IS NOT NULL AND coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
entries AS (
    SELECT DISTINCT dt, user_id, 'gold' AS tier, 300 AS amount, NULL AS purchase_id FROM m WHERE dt = register_dt OR day(dt) = 1
    UNION ALL
    SELECT DISTINCT dt, user_id, CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.user_id = p.user_id AND m.dt = p.dt) THEN 'gold-premier' ELSE 'free' END,
           coalesce(payment_amount, 0), purchase_id
    FROM purchase_daily p
),
labels AS (
    SELECT user_id, dt, min(CASE WHEN user_cluster IS NULL THEN '0_NO_LOGIN_GOLD' WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END) AS label
    FROM segment_daily GROUP BY ALL
),
named AS (
    SELECT date_trunc('month', dt)::DATE AS month, tier, coalesce(label, '0_NO_LOGIN_GOLD') AS segment, user_id, amount
    FROM entries LEFT JOIN labels USING (user_id, dt)
)
SELECT month, tier, segment, sum(amount)::BIGINT AS revenue, count(DISTINCT user_id) FILTER (amount > 0) AS payers_est
FROM named GROUP BY CUBE (month, tier, segment)
