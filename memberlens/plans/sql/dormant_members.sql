-- Members on the latest snapshot day whose latest login is 14 or more days old.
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
d AS (SELECT max(dt) AS d FROM member_status_daily),
cur AS (SELECT user_id, max(register_dt) AS register_dt FROM m, d WHERE m.dt = d.d AND user_id IS NOT NULL GROUP BY user_id),
lg AS (SELECT s.user_id, max(s.dt) AS last_login_dt FROM segment_daily s, d WHERE s.dt <= d.d AND s.user_id IS NOT NULL GROUP BY s.user_id)
SELECT cur.user_id, lg.last_login_dt, date_diff('day', lg.last_login_dt, d.d)::BIGINT AS days_since_login, cur.register_dt
FROM cur CROSS JOIN d LEFT JOIN lg ON cur.user_id = lg.user_id
WHERE lg.last_login_dt IS NULL OR lg.last_login_dt < d.d - INTERVAL 13 DAY
