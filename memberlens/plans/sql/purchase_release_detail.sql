-- Purchase rows repeated per member row and segment row, with tier, segment and release age.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END AS withdraw_dt
    FROM member_status_daily
    WHERE ingest_date >= DATE '2018-03-30' AND ingest_date < DATE '2018-05-31'
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt, withdraw_dt
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
p AS (
    SELECT dt, user_id, purchase_id, item_id, payment_amount, release_date, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END AS rd
    FROM purchase_daily WHERE ingest_date >= DATE '2018-03-30'
),
s AS (SELECT dt, user_id, user_cluster FROM segment_daily WHERE ingest_date >= DATE '2018-03-30'),
j AS (
    SELECT p.*, m.user_id AS gold_user_id, s.user_cluster
    FROM p
    LEFT JOIN m ON p.user_id = m.user_id AND p.dt = m.dt
    LEFT JOIN s ON p.user_id = s.user_id AND p.dt = s.dt
)
SELECT dt, user_id, purchase_id, item_id, payment_amount, release_date,
       date_diff('day', rd, dt)::BIGINT AS diff_release,
       CASE WHEN date_trunc('month', dt) = date_trunc('month', rd) THEN 'new_release' ELSE 'after_release' END AS release,
       gold_user_id,
       CASE WHEN gold_user_id IS NOT NULL AND payment_amount > 0 THEN 'gold-premier'
            WHEN gold_user_id IS NOT NULL THEN 'gold' ELSE 'free' END AS user_flag,
       user_cluster,
       CASE WHEN date_diff('day', rd, dt) >= 0 AND date_diff('day', rd, dt) < 7 THEN 'in_7days' WHEN date_diff('day', rd, dt) >= 7 AND date_diff('day', rd, dt) < 30 THEN 'in_30days' WHEN date_diff('day', rd, dt) >= 30 AND date_diff('day', rd, dt) < 60 THEN 'in_60days' WHEN date_diff('day', rd, dt) >= 60 THEN 'over_60days' ELSE 'else' END AS relese_period
FROM j
