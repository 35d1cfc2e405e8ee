-- Monthly members and members with a positive purchase on a member day.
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
base AS (SELECT date_trunc('month', dt)::DATE AS month, count(DISTINCT user_id) AS members FROM mk GROUP BY 1),
paid AS (
    SELECT date_trunc('month', p.dt)::DATE AS month, count(DISTINCT p.user_id) AS payers
    FROM purchase_daily p JOIN mk ON p.user_id = mk.user_id AND p.dt = mk.dt
    WHERE p.payment_amount > 0 GROUP BY 1
)
SELECT base.month, members, coalesce(payers, 0) AS payers, (coalesce(payers, 0) / members)::DOUBLE AS rate
FROM base LEFT JOIN paid ON base.month = paid.month
