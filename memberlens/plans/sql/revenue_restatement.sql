-- Revenue of each business day by how late it was delivered.
WITH parsed AS (
    SELECT dt, user_id, ingest_date,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT dt, user_id, register_dt, withdraw_dt, min(ingest_date) AS arrived
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
    GROUP BY ALL
),
entries AS (
    SELECT dt, arrived - dt AS delay_days, 300 AS amount FROM m WHERE user_id IS NOT NULL AND (dt = register_dt OR day(dt) = 1)
    UNION ALL
    SELECT dt, min(ingest_date) - dt, coalesce(any_value(payment_amount), 0) FROM purchase_daily GROUP BY purchase_id, dt
),
daily AS (SELECT dt, delay_days::BIGINT AS delay_days, sum(amount)::BIGINT AS new_revenue FROM entries GROUP BY ALL)
SELECT a.dt, a.delay_days, a.new_revenue, (sum(b.new_revenue) FILTER (b.delay_days <= a.delay_days))::BIGINT AS known_revenue,
       known_revenue / nullif(sum(b.new_revenue), 0)::DOUBLE AS known_share
FROM daily a JOIN daily b ON a.dt = b.dt GROUP BY a.dt, a.delay_days, a.new_revenue
