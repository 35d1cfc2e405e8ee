-- Distinct normalized daily labels with their raw row counts.
SELECT dt, user_id, CASE WHEN user_cluster IS NULL THEN '0_NO_LOGIN_GOLD' WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END AS user_cluster, count(*) AS raw_labels
FROM segment_daily GROUP BY 1, 2, 3
