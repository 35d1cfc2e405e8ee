-- Rows and distinct rows (ignoring delivery day) per table and business day.
SELECT 'member_status_daily' AS table_name, r.dt, r.row_count, d.distinct_rows, r.row_count - d.distinct_rows AS copies
FROM (SELECT dt, count(*) AS row_count FROM member_status_daily GROUP BY dt) r
JOIN (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT dt, user_id, register_dt, withdraw_dt FROM member_status_daily) GROUP BY dt) d ON r.dt = d.dt
UNION ALL
SELECT 'purchase_daily' AS table_name, r.dt, r.row_count, d.distinct_rows, r.row_count - d.distinct_rows AS copies
FROM (SELECT dt, count(*) AS row_count FROM purchase_daily GROUP BY dt) r
JOIN (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT dt, user_id, purchase_id, item_id, payment_amount, release_date FROM purchase_daily) GROUP BY dt) d ON r.dt = d.dt
UNION ALL
SELECT 'segment_daily' AS table_name, r.dt, r.row_count, d.distinct_rows, r.row_count - d.distinct_rows AS copies
FROM (SELECT dt, count(*) AS row_count FROM segment_daily GROUP BY dt) r
JOIN (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT dt, user_id, user_cluster FROM segment_daily) GROUP BY dt) d ON r.dt = d.dt
UNION ALL
SELECT 'action_daily' AS table_name, r.dt, r.row_count, d.distinct_rows, r.row_count - d.distinct_rows AS copies
FROM (SELECT dt, count(*) AS row_count FROM action_daily GROUP BY dt) r
JOIN (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT dt, user_id, action_type, action_count FROM action_daily) GROUP BY dt) d ON r.dt = d.dt
UNION ALL
SELECT 'spend_daily' AS table_name, r.dt, r.row_count, d.distinct_rows, r.row_count - d.distinct_rows AS copies
FROM (SELECT dt, count(*) AS row_count FROM spend_daily GROUP BY dt) r
JOIN (SELECT dt, count(*) AS distinct_rows FROM (SELECT DISTINCT dt, user_id, spend, spend_coin FROM spend_daily) GROUP BY dt) d ON r.dt = d.dt
