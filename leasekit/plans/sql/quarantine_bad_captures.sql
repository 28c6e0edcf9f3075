-- Captures no extractor can use, each with the first check it fails.
WITH r AS (
  SELECT capture_id, kind, request_key,
    CASE
      WHEN kind NOT IN ('landing', 'roster', 'search', 'production', 'county', 'wellbore', 'lease_detail', 'gis', 'land') THEN 'bad_kind'
      WHEN attempt < 1 THEN 'bad_attempt'
      WHEN (kind = 'search' AND (district IS NULL OR pattern IS NULL))
        OR (kind IN ('production', 'county', 'wellbore', 'lease_detail', 'gis') AND (district IS NULL OR lease_number IS NULL))
        OR (kind = 'land' AND api_number IS NULL) THEN 'missing_request'
      WHEN error IS NULL AND coalesce(body, '') = '' AND coalesce(body_text, '') = '' THEN 'no_content'
    END AS reason
  FROM captures
)
SELECT * FROM r WHERE reason IS NOT NULL
