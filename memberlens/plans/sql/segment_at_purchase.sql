-- Each purchase with the buyer's last known segment on or before its day.
WITH labels AS (
    SELECT user_id, dt, min(CASE WHEN user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY') THEN user_cluster ELSE 'else' END) AS user_cluster
    FROM segment_daily WHERE user_cluster IS NOT NULL GROUP BY user_id, dt
),
sold AS (SELECT DISTINCT purchase_id, dt, user_id, item_id, payment_amount FROM purchase_daily)
SELECT purchase_id, s.dt, s.user_id, item_id, payment_amount, l.user_cluster, l.dt AS segment_dt, s.dt - l.dt AS segment_age_days
FROM sold s ASOF LEFT JOIN labels l ON s.user_id = l.user_id AND s.dt >= l.dt
