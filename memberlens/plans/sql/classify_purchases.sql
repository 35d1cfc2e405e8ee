-- Each purchase row with the buyer's tier that day.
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
mk AS (SELECT DISTINCT user_id, dt FROM m WHERE user_id IS NOT NULL)
SELECT p.purchase_id, p.dt, p.user_id, p.payment_amount, mk.user_id IS NOT NULL AS is_member,
       CASE WHEN mk.user_id IS NOT NULL AND p.payment_amount > 0 THEN 'gold-premier'
            WHEN mk.user_id IS NOT NULL THEN 'gold' ELSE 'free' END AS user_flag
FROM purchase_daily p LEFT JOIN mk ON p.user_id = mk.user_id AND p.dt = mk.dt
