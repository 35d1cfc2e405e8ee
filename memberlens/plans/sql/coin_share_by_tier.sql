-- Monthly coin share of spend for members and non-members.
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
g AS (
    SELECT date_trunc('month', sp.dt)::DATE AS month, CASE WHEN mk.user_id IS NOT NULL THEN 'gold' ELSE 'free' END AS user_flag,
           count(DISTINCT sp.user_id) AS spenders, coalesce(sum(sp.spend), 0)::BIGINT AS spend,
           coalesce(sum(sp.spend_coin), 0)::BIGINT AS spend_coin
    FROM spend_daily sp LEFT JOIN mk ON sp.user_id = mk.user_id AND sp.dt = mk.dt
    WHERE sp.user_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN spend <> 0 THEN spend_coin / spend END::DOUBLE AS coin_share FROM g
