-- Captures fetched before some capture that arrived ahead of them, with the lag in seconds.
WITH w AS (
  SELECT capture_id, kind, fetched_at,
    max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM captures
)
SELECT capture_id, kind, fetched_at, floor((epoch_us(prev_max) - epoch_us(fetched_at)) / 1000000)::BIGINT AS lag_seconds
FROM w WHERE prev_max > fetched_at
