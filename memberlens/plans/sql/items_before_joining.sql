-- Items that accounts bought without a membership, and how many joined within a week.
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
joins AS (
    SELECT DISTINCT user_id, dt FROM m a
    WHERE dt > (SELECT min(dt) FROM member_status_daily) AND NOT EXISTS (SELECT 1 FROM m b WHERE b.user_id = a.user_id AND b.dt = a.dt - 1)
),
free AS (
    SELECT DISTINCT purchase_id, dt, user_id, item_id, coalesce(payment_amount, 0) AS amount,
           EXISTS (SELECT 1 FROM joins j WHERE j.user_id = p.user_id AND j.dt BETWEEN p.dt + 1 AND p.dt + 7) AS joined
    FROM purchase_daily p
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = p.user_id AND m.dt = p.dt)
)
SELECT item_id, count(DISTINCT user_id) AS free_buyers, count(DISTINCT user_id) FILTER (joined) AS joined_buyers,
       coalesce(sum(amount) FILTER (joined), 0)::BIGINT AS joined_revenue, joined_buyers / free_buyers AS join_rate
FROM free GROUP BY item_id
