-- Member purchases over fees plus member purchases, one member row per user-day.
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
kept AS (
    SELECT dt, user_id, register_dt, withdraw_dt FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, dt ORDER BY register_dt DESC NULLS LAST, withdraw_dt DESC NULLS LAST) AS rn
        FROM m
    ) WHERE rn = 1
),
t AS (
    SELECT dt, user_id, sum(payment_amount) AS total
    FROM purchase_daily WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-09' AND user_id IS NOT NULL
    GROUP BY dt, user_id
),
e AS (
    SELECT dt, 300 AS amount, false AS premier FROM kept WHERE coalesce(dt = register_dt OR dayofmonth(dt) = 1, false)
    UNION ALL
    SELECT t.dt, t.total, true FROM t JOIN kept ON t.user_id = kept.user_id AND t.dt = kept.dt
),
d AS (
    SELECT dt AS date_pay, sum(amount)::BIGINT AS all_pay, sum(CASE WHEN premier THEN amount END)::BIGINT AS premier_pay
    FROM e GROUP BY dt
)
SELECT date_pay, all_pay, premier_pay,
       CASE WHEN all_pay = 0 THEN NULL WHEN premier_pay IS NULL THEN 0.0 ELSE premier_pay / all_pay END::DOUBLE AS rate
FROM d
