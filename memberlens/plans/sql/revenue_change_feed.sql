-- Revenue known after each delivery day, less that known after the day before.
WITH parsed AS (
    SELECT dt, user_id, ingest_date,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT dt, user_id, min(ingest_date) AS since, min(ingest_date) FILTER (dt = register_dt OR day(dt) = 1) AS billed
    FROM parsed WHERE user_id IS NOT NULL AND coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false) GROUP BY ALL
),
p AS (SELECT purchase_id, dt, user_id, coalesce(payment_amount, 0) AS amount, min(ingest_date) AS sold FROM purchase_daily GROUP BY ALL),
deliveries AS (SELECT DISTINCT ingest_date AS i FROM member_status_daily UNION SELECT DISTINCT ingest_date FROM purchase_daily),
known AS (
    SELECT i, dt, 'gold' AS tier, 300 AS amount FROM deliveries JOIN m ON billed <= i
    UNION ALL
    SELECT i, p.dt, CASE WHEN m.since <= i THEN 'gold-premier' ELSE 'free' END, amount
    FROM deliveries JOIN p ON sold <= i LEFT JOIN m ON m.user_id = p.user_id AND m.dt = p.dt
),
totals AS (
    SELECT i, k.dt, k.tier, coalesce(sum(amount), 0)::BIGINT AS revenue
    FROM deliveries CROSS JOIN (SELECT DISTINCT dt, tier FROM known) k LEFT JOIN known USING (i, dt, tier) GROUP BY ALL
),
changes AS (SELECT i AS ingest_date, dt, tier, revenue - coalesce(lag(revenue) OVER (PARTITION BY dt, tier ORDER BY i), 0) AS revenue_change FROM totals)
SELECT * FROM changes WHERE revenue_change <> 0
