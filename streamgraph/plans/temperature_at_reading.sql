-- Every sensor reading with the temperature last measured before it.
WITH readings AS (
  SELECT DISTINCT partition, "offset", key, value, timestamp FROM reading_records WHERE topic = 'sensor.readings'
),
fields AS (
  SELECT DISTINCT partition, "offset", timestamp,
    list_transform(string_split(regexp_replace(value, ',+$', ''), ','), lambda x: trim(x, ' ')) AS f
  FROM metric_records WHERE topic = 'ops.metrics' AND key = 'gw-ingest-00'
),
temperatures AS (
  SELECT timestamp, arg_max(f[4]::DOUBLE, (partition, "offset")) AS number
  FROM fields
  WHERE len(f) = 4 AND NOT list_contains(f, '') AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND f[2] = 'temp_°C'
  GROUP BY timestamp
)
SELECT r.*, t.timestamp AS measured_at, t.number AS temperature
FROM readings r ASOF LEFT JOIN temperatures t ON r.timestamp >= t.timestamp
