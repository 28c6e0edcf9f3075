-- Well id of the first lease-detail link on each usable wellbore page.
WITH p AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    regexp_extract(split_part(split_part(body, 'leaseDetailAction', 2), '>', 1), 'apiNo=([0-9]+)', 1) AS api_id
  FROM captures
  WHERE kind = 'wellbore' AND error IS NULL AND body IS NOT NULL
    AND NOT contains(body, '<title>Login') AND NOT contains(body, 'Choose an Application')
    AND NOT contains(body, 'No results found')
)
SELECT capture_id, lease_key, api_id FROM p WHERE api_id <> ''
