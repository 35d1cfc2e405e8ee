-- Action rows with a user, a type and a non-negative count.
SELECT dt, user_id, action_type, action_count, ingest_date
FROM action_daily WHERE user_id IS NOT NULL AND action_type IS NOT NULL AND action_count >= 0
