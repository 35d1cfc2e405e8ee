-- Members per day and those with any segment row that day.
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
lg AS (SELECT DISTINCT user_id, dt FROM segment_daily WHERE user_id IS NOT NULL)
SELECT mk.dt, count(*) AS members, count(lg.user_id) AS logged_in, (count(lg.user_id) / count(*))::DOUBLE AS rate
FROM mk LEFT JOIN lg ON mk.user_id = lg.user_id AND mk.dt = lg.dt
GROUP BY mk.dt
