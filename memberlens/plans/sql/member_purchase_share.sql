-- Member purchase totals repeated per member row and segment row; both columns equal.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END AS withdraw_dt
    FROM member_status_daily
    WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-09'
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt, withdraw_dt
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
t AS (
    SELECT dt, user_id, sum(payment_amount) AS total
    FROM purchase_daily WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-09' AND user_id IS NOT NULL
    GROUP BY dt, user_id
),
s AS (SELECT dt, user_id FROM segment_daily WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-09'),
j AS (
    SELECT t.dt, t.total FROM t
    JOIN m ON t.user_id = m.user_id AND t.dt = m.dt
    LEFT JOIN s ON t.user_id = s.user_id AND t.dt = s.dt
)
SELECT dt AS date_pay, sum(total)::BIGINT AS all_pay, sum(total)::BIGINT AS premier_pay
FROM j
GROUP BY dt
