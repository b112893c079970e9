-- Hosts that sent nothing for more than six hours of record time.
WITH r AS (SELECT key, "timestamp" AS t FROM metric_records WHERE topic = 'ops.metrics'),
n AS (
    SELECT key, t AS last_seen, lead(t) OVER (PARTITION BY key ORDER BY t) AS resumed_at
    FROM (SELECT DISTINCT * FROM r WHERE key IS NOT NULL)
)
SELECT key, last_seen, resumed_at
FROM n
WHERE epoch_us(coalesce(resumed_at, (SELECT max(t) FROM r))) - epoch_us(last_seen) > 21600000000
