-- Month-to-month label changes, labels taken on each user's last day with rows in the month.
WITH s AS (
    SELECT user_id, dt, CASE WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY', '9_UNKNOWN') THEN user_cluster ELSE 'else' END AS label
    FROM segment_daily WHERE user_id IS NOT NULL
),
last_day AS (SELECT user_id, date_trunc('month', dt)::DATE AS month, max(dt) AS d FROM s GROUP BY 1, 2),
ml AS (
    SELECT l.user_id, l.month, min(s.label) AS label
    FROM last_day l JOIN s ON s.user_id = l.user_id AND s.dt = l.d GROUP BY 1, 2
)
SELECT cur.month, prev.label AS from_cluster, cur.label AS to_cluster, count(*) AS users
FROM ml cur JOIN ml prev ON cur.user_id = prev.user_id AND prev.month = (cur.month - INTERVAL 1 MONTH)::DATE
GROUP BY 1, 2, 3
