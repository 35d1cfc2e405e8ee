-- Daily action totals beside the user-day's total spend.
WITH a AS (SELECT dt, action_type, user_id, sum(action_count)::BIGINT AS count_action FROM action_daily GROUP BY dt, action_type, user_id),
sp AS (SELECT dt, user_id, sum(spend)::BIGINT AS spend, sum(spend_coin)::BIGINT AS spend_coin FROM spend_daily WHERE user_id IS NOT NULL GROUP BY dt, user_id)
SELECT a.dt, a.action_type, a.user_id, a.count_action, sp.spend, sp.spend_coin
FROM a LEFT JOIN sp ON a.user_id = sp.user_id AND a.dt = sp.dt
