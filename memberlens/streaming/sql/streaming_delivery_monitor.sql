-- Rows, late rows, largest delay and business days per delivery day of the action table.
SELECT ingest_date, count(*) AS row_count, count(*) FILTER (WHERE dt < ingest_date) AS late_rows,
       max(date_diff('day', dt, ingest_date))::BIGINT AS max_delay_days, count(DISTINCT dt) AS days_touched
FROM action_daily GROUP BY ingest_date
