-- Monthly revenue by the members' segment on their first login day of the month.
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
first_label AS (
    SELECT user_id, date_trunc('month', dt)::DATE AS month, CASE WHEN user_cluster IS NULL THEN '0_NO_LOGIN_GOLD' WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END AS segment
    FROM segment_daily QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY dt, segment) = 1
),
fees AS (
    SELECT user_id, date_trunc('month', dt)::DATE AS month, 300 * count(DISTINCT CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END) AS fees
    FROM m WHERE user_id IS NOT NULL GROUP BY ALL
),
bought AS (
    SELECT user_id, date_trunc('month', dt)::DATE AS month, sum(payment_amount) AS paid
    FROM (SELECT DISTINCT user_id, dt, purchase_id, payment_amount FROM purchase_daily) p
    WHERE EXISTS (SELECT 1 FROM m WHERE m.user_id = p.user_id AND m.dt = p.dt) GROUP BY ALL
),
mix AS (
    SELECT month, coalesce(segment, '0_NO_LOGIN_GOLD') AS segment, count(*) AS members, sum(fees)::BIGINT AS fee_revenue,
           coalesce(sum(paid), 0)::BIGINT AS purchase_revenue
    FROM fees LEFT JOIN bought USING (user_id, month) LEFT JOIN first_label USING (user_id, month) GROUP BY 1, 2
)
SELECT *, (fee_revenue + purchase_revenue) / nullif(sum(fee_revenue + purchase_revenue) OVER (PARTITION BY month), 0)::DOUBLE AS revenue_share
FROM mix
