-- Runs of months missing inside each lease's held span.
WITH held AS (
  SELECT DISTINCT lease_key, year * 12 + b AS m
  FROM month_masks, range(0, 12) r(b) WHERE (month_mask >> b) & 1 = 1
), nxt AS (
  SELECT lease_key, m, lead(m) OVER (PARTITION BY lease_key ORDER BY m) AS n FROM held
)
SELECT lease_key,
  make_date(((m + 1) // 12)::INT, ((m + 1) % 12 + 1)::INT, 1) AS gap_start,
  make_date(((n - 1) // 12)::INT, ((n - 1) % 12 + 1)::INT, 1) AS gap_end,
  (n - m - 1)::INT AS months
FROM nxt WHERE n > m + 1
