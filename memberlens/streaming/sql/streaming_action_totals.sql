-- Actions, rows and distinct users per day and exact action type.
SELECT dt, action_type, coalesce(sum(action_count), 0)::BIGINT AS actions, count(*) AS row_count, count(DISTINCT user_id) AS active_users
FROM action_daily GROUP BY dt, action_type
