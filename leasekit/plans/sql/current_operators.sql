-- Current operator name and number of each lease detail page; pages lacking either give no row.
WITH p AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    nullif(replace(regexp_replace(split_part(split_part(split_part(body, 'Current Operator Name:', 2), '>', 2), '</strong', 1), '^\s+|\s+$', '', 'g'), '&amp;', '&'), '') AS operator,
    nullif(trim(split_part(split_part(split_part(body, 'Current Operator Number:', 2), '>', 2), '</strong', 1)), '') AS operator_no
  FROM captures WHERE kind = 'lease_detail' AND error IS NULL
)
SELECT * FROM p WHERE operator IS NOT NULL AND operator_no IS NOT NULL
