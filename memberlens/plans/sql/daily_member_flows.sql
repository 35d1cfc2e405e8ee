-- Members, members gained and lost versus the previous calendar day.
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
days AS (SELECT DISTINCT dt FROM member_status_daily),
first_day AS (SELECT min(dt) AS f FROM member_status_daily),
cnt AS (
    SELECT days.dt,
           (SELECT count(*) FROM mk WHERE mk.dt = days.dt) AS members,
           (SELECT count(*) FROM mk a WHERE a.dt = days.dt AND NOT EXISTS (SELECT 1 FROM mk b WHERE b.user_id = a.user_id AND b.dt = days.dt - 1)) AS gained,
           (SELECT count(*) FROM mk a WHERE a.dt = days.dt - 1 AND NOT EXISTS (SELECT 1 FROM mk b WHERE b.user_id = a.user_id AND b.dt = days.dt)) AS lost
    FROM days
)
SELECT dt, members, CASE WHEN dt <> f THEN gained END AS gained, CASE WHEN dt <> f THEN lost END AS lost
FROM cnt, first_day
