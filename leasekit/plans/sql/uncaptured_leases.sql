-- Catalog leases never requested for production, or whose every request failed.
WITH cat AS (
  SELECT district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    arg_min(name, (source_file, line_no)) AS name, arg_min(well_type, (source_file, line_no)) AS well_type
  FROM leases GROUP BY 1
), c AS (
  SELECT request_key, attempt, capture_id,
    district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    CASE WHEN error IS NOT NULL THEN 'retry'
      WHEN contains(lower(alert_text), 'invalid') OR contains(lower(alert_text), 'not found') THEN 'empty'
      WHEN contains(body, 'Session Timed Out') THEN 'retry'
      WHEN contains(body, 'No Data Found') OR contains(body, 'No Matches Found') THEN 'empty'
      ELSE 'data' END AS outcome
  FROM captures WHERE kind = 'production' AND district IS NOT NULL AND lease_number IS NOT NULL
), req AS (
  SELECT request_key, any_value(lease_key) AS lease_key,
    bool_or(outcome <> 'retry' AND attempt <= 2) AS covered
  FROM c GROUP BY request_key
), per AS (
  SELECT lease_key, count(*) AS requests, bool_or(covered) AS covered FROM req GROUP BY lease_key
)
SELECT cat.lease_key, cat.name, cat.well_type, coalesce(per.requests, 0) AS requests
FROM cat LEFT JOIN per USING (lease_key)
WHERE NOT coalesce(per.covered, false)
