-- Sum of action_count per day, exact action type and user.
SELECT dt, action_type, user_id, sum(action_count)::BIGINT AS count_action FROM action_daily GROUP BY dt, action_type, user_id
