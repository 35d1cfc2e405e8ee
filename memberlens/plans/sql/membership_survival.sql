-- Share of registrations that outlast each tenure, by those seen on the day after it.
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
risk AS (
    SELECT a.dt - register_dt AS tenure_days, NOT EXISTS (SELECT 1 FROM m b WHERE b.user_id = a.user_id AND b.dt = a.dt + 1) AS ended
    FROM m a
    WHERE register_dt <= dt AND EXISTS (SELECT 1 FROM member_status_daily s WHERE s.user_id = a.user_id AND s.dt = a.dt + 1)
),
rates AS (SELECT tenure_days, count(*) AS at_risk, count(*) FILTER (ended) AS ended, count(*) FILTER (ended) / count(*) AS end_rate FROM risk GROUP BY 1)
SELECT *, product(1 - end_rate) OVER (ORDER BY tenure_days) AS survival FROM rates
