-- Cohort retention 0-60 days after registration.
WITH parsed AS (
    SELECT dt, user_id,
           CASE WHEN regexp_full_match(register_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(register_dt, '%Y-%m-%d')::DATE END AS register_dt,
           CASE WHEN withdraw_dt = 'NULL' THEN DATE '2000-04-01' ELSE CASE WHEN regexp_full_match(withdraw_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(withdraw_dt, '%Y-%m-%d')::DATE END END AS withdraw_dt
    FROM member_status_daily
    WHERE TRUE
),
m AS (
    SELECT DISTINCT dt, user_id, register_dt, withdraw_dt
    FROM parsed
    WHERE coalesce(register_dt > withdraw_dt OR dt = withdraw_dt, false)
),
mk AS (SELECT DISTINCT user_id, dt FROM m WHERE user_id IS NOT NULL),
b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM member_status_daily),
regs AS (
    SELECT DISTINCT m.user_id, m.register_dt FROM m, b
    WHERE m.user_id IS NOT NULL AND m.dt = m.register_dt AND m.register_dt >= b.lo
),
n AS (SELECT range::INTEGER AS day_offset FROM range(61)),
e AS (
    SELECT regs.*, n.day_offset, (regs.register_dt + n.day_offset) AS probe FROM regs, n, b
    WHERE regs.register_dt + n.day_offset <= b.hi
)
SELECT date_trunc('month', e.register_dt)::DATE AS cohort_month, e.day_offset, count(*) AS eligible, count(mk.user_id) AS retained,
       (count(mk.user_id) / count(*))::DOUBLE AS rate
FROM e LEFT JOIN mk ON mk.user_id = e.user_id AND mk.dt = e.probe
GROUP BY 1, 2
