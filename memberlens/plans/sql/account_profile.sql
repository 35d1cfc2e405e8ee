-- Each account's membership, payments and activity to date.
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
users AS (
    SELECT user_id FROM member_status_daily UNION SELECT user_id FROM purchase_daily UNION SELECT user_id FROM segment_daily
    UNION SELECT user_id FROM action_daily UNION SELECT user_id FROM spend_daily
),
mem AS (
    SELECT user_id, max(dt) = (SELECT max(dt) FROM member_status_daily) AS is_member, max(register_dt) AS register_dt,
           count(DISTINCT dt) AS member_days, 300 * count(DISTINCT CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END) AS fees
    FROM m GROUP BY user_id
),
buy AS (
    SELECT user_id, count(*) AS purchases, sum(payment_amount) AS purchase_revenue
    FROM (SELECT DISTINCT user_id, purchase_id, payment_amount FROM purchase_daily) GROUP BY user_id
),
act AS (SELECT user_id, sum(action_count) AS actions FROM action_daily GROUP BY user_id),
spe AS (SELECT user_id, sum(spend) AS spend FROM spend_daily GROUP BY user_id),
seen AS (
    SELECT user_id, max(dt) AS last_active_dt FROM (
        SELECT user_id, dt FROM purchase_daily UNION ALL SELECT user_id, dt FROM segment_daily
        UNION ALL SELECT user_id, dt FROM action_daily UNION ALL SELECT user_id, dt FROM spend_daily
    ) GROUP BY user_id
)
SELECT user_id, coalesce(is_member, false) AS is_member, register_dt, coalesce(member_days, 0)::BIGINT AS member_days,
       coalesce(fees, 0)::BIGINT AS fees, coalesce(purchases, 0)::BIGINT AS purchases, coalesce(purchase_revenue, 0)::BIGINT AS purchase_revenue,
       coalesce(spend, 0)::BIGINT AS spend, coalesce(actions, 0)::BIGINT AS actions, last_active_dt
FROM users LEFT JOIN mem USING (user_id) LEFT JOIN buy USING (user_id) LEFT JOIN act USING (user_id)
LEFT JOIN spe USING (user_id) LEFT JOIN seen USING (user_id)
WHERE user_id IS NOT NULL
