-- Distinct parsed snapshot rows with their membership status.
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
)
SELECT DISTINCT dt, user_id, register_dt, withdraw_dt,
       CASE WHEN coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false) THEN 'gold' ELSE 'free' END AS status
FROM parsed
