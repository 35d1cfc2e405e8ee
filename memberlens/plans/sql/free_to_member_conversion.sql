-- Users who log in before any membership, by month and segment, and those who join next.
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
logins AS (
    SELECT s.user_id, s.dt, date_trunc('month', s.dt)::DATE AS month, CASE WHEN user_cluster IS NULL THEN '0_NO-LOGIN_GOLD' WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END AS label
    FROM segment_daily s
    WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = s.user_id AND m.dt <= s.dt)
),
counted AS (
    SELECT user_id, month, label AS user_cluster
    FROM logins QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY dt DESC, label) = 1
)
SELECT month, user_cluster, count(*) AS free_users,
       count(*) FILTER (EXISTS (SELECT 1 FROM m WHERE m.user_id = c.user_id)
                        AND NOT EXISTS (SELECT 1 FROM logins l WHERE l.user_id = c.user_id AND l.month > c.month)) AS joined,
       joined / free_users AS rate
FROM counted c GROUP BY month, user_cluster
