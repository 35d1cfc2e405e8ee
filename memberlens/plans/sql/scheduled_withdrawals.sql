-- Withdrawal dates seen ahead of time per user.
WITH p AS (
    SELECT dt, user_id, CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt, CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt FROM member_status_daily
)
SELECT user_id, withdraw_dt, min(dt) AS first_notice_dt, date_diff('day', min(dt), withdraw_dt)::BIGINT AS notice_days,
       max(register_dt) AS register_dt
FROM p WHERE user_id IS NOT NULL AND withdraw_dt > dt AND register_dt < withdraw_dt
GROUP BY user_id, withdraw_dt
