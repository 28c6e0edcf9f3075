-- Searches still pending after restarting discovery over the saved checkpoint and the captured searches.
WITH c AS (
  SELECT capture_id, request_key, attempt, district, pattern
  FROM captures
  WHERE kind = 'search' AND attempt <= 3
    AND NOT (error IS NOT NULL OR (coalesce(contains(body, 'Session Timed Out'), false)
                                   AND NOT coalesce(contains(alert_text, 'cannot be less than'), false)))
), chosen AS (
  SELECT arg_min(district, (attempt, capture_id)) AS district, arg_min(pattern, (attempt, capture_id)) AS pattern
  FROM c GROUP BY request_key
), done AS (
  SELECT district, pattern FROM searches_done UNION SELECT district, pattern FROM chosen
), d AS (
  SELECT district, form_code, row_number() OVER (ORDER BY form_code, district)::INT AS district_order FROM districts
)
SELECT d.district, p.pattern, d.form_code, d.district_order, p.position
FROM d CROSS JOIN (SELECT DISTINCT pattern, position FROM patterns) p
WHERE NOT EXISTS (SELECT 1 FROM done s WHERE s.district = d.district AND s.pattern = p.pattern)
ORDER BY d.district_order, p.position
