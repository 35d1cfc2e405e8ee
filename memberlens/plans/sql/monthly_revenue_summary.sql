-- Monthly fees, member and other purchase revenue, paying members.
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
fees AS (
    SELECT date_trunc('month', date_pay)::DATE AS month, 300 * count(*) AS fee_revenue
    FROM (SELECT DISTINCT user_id, CASE WHEN date_trunc('month', register_dt) = date_trunc('month', dt) THEN register_dt ELSE date_trunc('month', dt)::DATE END AS date_pay FROM m WHERE user_id IS NOT NULL) GROUP BY 1
),
pt AS (SELECT dp.*, mk.user_id IS NOT NULL AS mem FROM dp LEFT JOIN mk ON dp.user_id = mk.user_id AND dp.dt = mk.dt),
buys AS (
    SELECT date_trunc('month', dt)::DATE AS month,
           sum(CASE WHEN mem THEN payment_amount END) AS mpr,
           sum(CASE WHEN NOT mem THEN payment_amount END) AS opr,
           count(DISTINCT CASE WHEN mem AND payment_amount > 0 THEN user_id END) AS pm
    FROM pt GROUP BY 1
)
SELECT coalesce(f.month, b.month) AS month, coalesce(fee_revenue, 0)::BIGINT AS fee_revenue,
       coalesce(mpr, 0)::BIGINT AS member_purchase_revenue, coalesce(opr, 0)::BIGINT AS other_purchase_revenue,
       coalesce(pm, 0)::BIGINT AS paying_members
FROM fees f FULL JOIN buys b ON f.month = b.month
