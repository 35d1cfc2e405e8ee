-- Spend rows counted once, by tier and the user-day's lowest normalized segment.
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
lab AS (SELECT user_id, dt, min(CASE WHEN user_cluster IS NULL THEN '0_NO-LOGIN_GOLD' WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END) AS c FROM segment_daily GROUP BY user_id, dt),
sp AS (SELECT * FROM spend_daily WHERE user_id IS NOT NULL)
SELECT sp.dt, CASE WHEN mk.user_id IS NOT NULL THEN 'gold' ELSE 'free' END AS user_flag,
       coalesce(lab.c, '0_NO-LOGIN_GOLD') AS user_cluster,
       count(DISTINCT sp.user_id) AS spenders, sum(sp.spend)::BIGINT AS spend, sum(sp.spend_coin)::BIGINT AS spend_coin
FROM sp
LEFT JOIN mk ON sp.user_id = mk.user_id AND sp.dt = mk.dt
LEFT JOIN lab ON sp.user_id = lab.user_id AND sp.dt = lab.dt
GROUP BY 1, 2, 3
