-- Accounts by month of first login: bought within 30 days, and joined within 30 days of that.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt
    FROM parsed
    WHERE user_id IS NOT NULL AND coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
j AS (SELECT user_id, min(dt) AS j FROM m GROUP BY user_id),
f AS (SELECT user_id, min(dt) AS f FROM segment_daily WHERE user_id IS NOT NULL GROUP BY user_id),
entered AS (SELECT user_id, f, j FROM f LEFT JOIN j USING (user_id) WHERE j IS NULL OR j > f),
steps AS (
    SELECT f, j, (SELECT min(dt) FROM purchase_daily p WHERE p.user_id = e.user_id AND payment_amount > 0 AND dt BETWEEN f AND f + 30 AND (j IS NULL OR dt < j)) AS p
    FROM entered e
)
SELECT date_trunc('month', f)::DATE AS month, count(*) AS logged_in, count(p) AS bought,
       count(*) FILTER (p IS NOT NULL AND j <= p + 30) AS joined_after_purchase, count(*) FILTER (p IS NULL AND j <= f + 30) AS joined_without_purchase,
       count(*) FILTER (j IS NULL AND coalesce(p, f) + 30 > (SELECT max(dt) FROM member_status_daily)) AS still_open
FROM steps GROUP BY 1
