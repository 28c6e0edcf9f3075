-- Done searches after a run: the saved set plus every search request that ended with data or an empty result.
WITH c AS (
  SELECT request_key, attempt, capture_id, district, pattern
  FROM captures
  WHERE kind = 'search' AND attempt <= 3
    AND NOT (error IS NOT NULL OR (coalesce(contains(body, 'Session Timed Out'), false)
                                   AND NOT coalesce(contains(alert_text, 'cannot be less than'), false)))
), chosen AS (
  SELECT request_key, arg_min(district, (attempt, capture_id)) AS district, arg_min(pattern, (attempt, capture_id)) AS pattern
  FROM c GROUP BY request_key
)
SELECT DISTINCT district, pattern FROM (
  SELECT district, pattern FROM searches_done
  UNION ALL SELECT district, pattern FROM chosen
) u
