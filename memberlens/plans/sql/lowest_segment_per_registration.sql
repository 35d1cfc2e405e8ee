-- Lowest normalized label over each registration's member days.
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
labelled AS (
    SELECT m.user_id, m.register_dt, CASE WHEN s.user_cluster IS NULL THEN '0_NO_LOGIN_GOLD' WHEN s.user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN s.user_cluster ELSE 'else' END AS c
    FROM m LEFT JOIN segment_daily s ON m.user_id = s.user_id AND m.dt = s.dt
    WHERE m.user_id IS NOT NULL
)
SELECT user_id, register_dt, min(c) AS user_cluster FROM labelled GROUP BY user_id, register_dt
