-- Late and early deliveries per table and business day.
SELECT 'member_status_daily' AS table_name, dt, count(*) AS row_count, count(*) FILTER (WHERE ingest_date > dt) AS late_rows, count(*) FILTER (WHERE ingest_date < dt) AS early_rows, max(date_diff('day', dt, ingest_date))::BIGINT AS max_delay_days FROM member_status_daily GROUP BY dt
UNION ALL
SELECT 'purchase_daily' AS table_name, dt, count(*) AS row_count, count(*) FILTER (WHERE ingest_date > dt) AS late_rows, count(*) FILTER (WHERE ingest_date < dt) AS early_rows, max(date_diff('day', dt, ingest_date))::BIGINT AS max_delay_days FROM purchase_daily GROUP BY dt
UNION ALL
SELECT 'segment_daily' AS table_name, dt, count(*) AS row_count, count(*) FILTER (WHERE ingest_date > dt) AS late_rows, count(*) FILTER (WHERE ingest_date < dt) AS early_rows, max(date_diff('day', dt, ingest_date))::BIGINT AS max_delay_days FROM segment_daily GROUP BY dt
UNION ALL
SELECT 'action_daily' AS table_name, dt, count(*) AS row_count, count(*) FILTER (WHERE ingest_date > dt) AS late_rows, count(*) FILTER (WHERE ingest_date < dt) AS early_rows, max(date_diff('day', dt, ingest_date))::BIGINT AS max_delay_days FROM action_daily GROUP BY dt
UNION ALL
SELECT 'spend_daily' AS table_name, dt, count(*) AS row_count, count(*) FILTER (WHERE ingest_date > dt) AS late_rows, count(*) FILTER (WHERE ingest_date < dt) AS early_rows, max(date_diff('day', dt, ingest_date))::BIGINT AS max_delay_days FROM spend_daily GROUP BY dt
