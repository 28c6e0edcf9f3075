-- Well identifier of every production report: 42, county code, lease number padded to 6, well number padded to 2.
WITH h AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    coalesce(regexp_extract(body, 'Lease No:\s*(\d+)', 1), '') AS hl,
    coalesce(regexp_extract(regexp_extract(body, 'Well No:([^\r\n]*)', 1), '^[ \t]*(\d+)', 1), '') AS hw
  FROM captures WHERE kind = 'production' AND contains(body, 'Lease Name:')
), j AS (
  SELECT h.*, upper(m.county) AS county, c.fips
  FROM h LEFT JOIN lease_metadata m USING (lease_key) LEFT JOIN counties c ON c.county = upper(m.county)
)
SELECT capture_id, lease_key, county,
  CASE WHEN fips IS NOT NULL THEN '42' || fips || lpad(hl, greatest(6, length(hl))::INT, '0') || lpad(hw, greatest(2, length(hw))::INT, '0') END AS api_number
FROM j
