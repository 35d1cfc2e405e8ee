-- Every account and day from its first snapshot on, judged by the latest snapshot up to that day.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS r,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS w
    FROM member_status_daily
    WHERE user_id IS NOT NULL
),
days AS (
    SELECT user_id, unnest(generate_series(min(dt), (SELECT max(dt) FROM member_status_daily), INTERVAL 1 DAY))::DATE AS dt FROM parsed GROUP BY user_id
),
sources AS (SELECT DISTINCT user_id, dt AS source_dt FROM parsed),
latest AS (SELECT d.user_id, d.dt, source_dt FROM days d ASOF JOIN sources s ON d.user_id = s.user_id AND d.dt >= s.source_dt),
judged AS (SELECT l.*, r, coalesce(r > w OR l.dt = w, false) AS counts FROM latest l JOIN parsed p ON p.user_id = l.user_id AND p.dt = l.source_dt)
SELECT dt, user_id, bool_or(counts) AS is_member, max(r) FILTER (counts) AS register_dt, source_dt, source_dt < dt AS is_filled
FROM judged GROUP BY dt, user_id, source_dt
