-- Exact sizes and overlaps of all audiences of a month.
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
audiences AS (
    SELECT dt, 'member' AS audience, user_id FROM m
    UNION ALL SELECT dt, 'buyer', user_id FROM purchase_daily WHERE payment_amount > 0
    UNION ALL SELECT dt, 'segment:' || CASE WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END, user_id
              FROM segment_daily WHERE user_cluster IS NOT NULL
    UNION ALL SELECT dt, 'action:' || action_type, user_id FROM action_daily WHERE action_count > 0
),
sets AS (SELECT DISTINCT date_trunc('month', dt)::DATE AS month, audience, user_id FROM audiences WHERE user_id IS NOT NULL AND audience IS NOT NULL),
sizes AS (SELECT month, audience, count(*) AS users FROM sets GROUP BY ALL),
shared AS (
    SELECT a.month, a.audience AS a, b.audience AS b, count(*) AS users
    FROM sets a JOIN sets b ON a.month = b.month AND a.user_id = b.user_id AND a.audience < b.audience GROUP BY ALL
)
SELECT a.month, a.audience AS audience_a, b.audience AS audience_b, a.users AS users_a_est, b.users AS users_b_est, coalesce(s.users, 0) AS shared_est
FROM sizes a JOIN sizes b ON a.month = b.month AND a.audience < b.audience
LEFT JOIN shared s ON s.month = a.month AND s.a = a.audience AND s.b = b.audience
