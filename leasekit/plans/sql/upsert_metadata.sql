-- Lease metadata after applying every lookup page; last write wins separately per column group.
WITH county_pages AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    body_text,
    coalesce(list_filter(list_zip(list_transform(string_split(body, '<td')[2:], lambda x: trim(replace(split_part(x, '>', 2), '</td', ''))), list_transform(string_split(body, '<td')[2:], lambda x: trim(replace(split_part(x, '>', 2), '</td', '')))[2:]), lambda p: regexp_full_match(p[1], '[A-Z][A-Z ]*') AND regexp_full_match(p[2], '[0-9,]+'))[1][1], '') AS cell
  FROM captures WHERE kind = 'county' AND error IS NULL
), county_direct AS (
  SELECT p.capture_id, p.lease_key, c.county FROM county_pages p JOIN counties c ON c.county = p.cell
), county_updates AS (
  SELECT * FROM county_direct
  UNION ALL
  SELECT p.capture_id, p.lease_key, arg_min(c.county, c.fips)
  FROM county_pages p JOIN counties c ON contains(p.body_text, c.county)
    AND regexp_matches(p.body_text, regexp_escape(c.county) || '\s*[\d,]')
  WHERE p.capture_id NOT IN (SELECT capture_id FROM county_direct)
  GROUP BY p.capture_id, p.lease_key
), api_updates AS (
  SELECT capture_id, lease_key, api_id FROM (
    SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
      regexp_extract(split_part(split_part(body, 'leaseDetailAction', 2), '>', 1), 'apiNo=([0-9]+)', 1) AS api_id
    FROM captures
    WHERE kind = 'wellbore' AND error IS NULL AND body IS NOT NULL
      AND NOT contains(body, '<title>Login') AND NOT contains(body, 'Choose an Application')
      AND NOT contains(body, 'No results found')
  ) WHERE api_id <> ''
), operator_updates AS (
  SELECT * FROM (
    SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
      nullif(replace(regexp_replace(split_part(split_part(split_part(body, 'Current Operator Name:', 2), '>', 2), '</strong', 1), '^\s+|\s+$', '', 'g'), '&amp;', '&'), '') AS operator,
      nullif(trim(split_part(split_part(split_part(body, 'Current Operator Number:', 2), '>', 2), '</strong', 1)), '') AS operator_no
    FROM captures WHERE kind = 'lease_detail' AND error IS NULL
  ) WHERE operator IS NOT NULL AND operator_no IS NOT NULL
), gis_pages AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LAT (NAD83)', 2), '<td', 2), '>', 2), '<', 1)) AS lat83,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LONG (NAD83)', 2), '<td', 2), '>', 2), '<', 1)) AS lon83,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LAT (NAD27)', 2), '<td', 2), '>', 2), '<', 1)) AS lat27,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LONG (NAD27)', 2), '<td', 2), '>', 2), '<', 1)) AS lon27
  FROM captures WHERE kind = 'gis' AND error IS NULL
), gis_ok AS (
  SELECT *,
    regexp_full_match(lat83, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(lon83, '[+-]?(\d+\.?\d*|\.\d+)') AS has83,
    regexp_full_match(lat27, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(lon27, '[+-]?(\d+\.?\d*|\.\d+)') AS has27
  FROM gis_pages
), coord_updates AS (
  SELECT capture_id, lease_key,
    CASE WHEN has83 THEN lat83 ELSE lat27 END::DOUBLE AS lat,
    CASE WHEN has83 THEN lon83 ELSE lon27 END::DOUBLE AS lon,
    CASE WHEN has83 THEN 'NAD83' ELSE 'NAD27' END AS datum
  FROM gis_ok WHERE has83 OR has27
), keys AS (
  SELECT lease_key FROM lease_metadata UNION SELECT lease_key FROM county_updates UNION SELECT lease_key FROM api_updates
  UNION SELECT lease_key FROM operator_updates UNION SELECT lease_key FROM coord_updates
), upserted AS (
  SELECT k.lease_key,
    CASE WHEN cu.lease_key IS NOT NULL THEN cu.county ELSE m.county END AS county,
    CASE WHEN au.lease_key IS NOT NULL THEN au.api_id ELSE m.api_id END AS api_id,
    CASE WHEN ou.lease_key IS NOT NULL THEN ou.operator ELSE m.operator END AS operator,
    CASE WHEN ou.lease_key IS NOT NULL THEN ou.operator_no ELSE m.operator_no END AS operator_no,
    CASE WHEN gu.lease_key IS NOT NULL THEN gu.lat ELSE m.lat END AS lat,
    CASE WHEN gu.lease_key IS NOT NULL THEN gu.lon ELSE m.lon END AS lon,
    CASE WHEN gu.lease_key IS NOT NULL THEN gu.datum ELSE m.datum END AS datum
  FROM (SELECT lease_key FROM keys WHERE lease_key IS NOT NULL) k
  LEFT JOIN lease_metadata m USING (lease_key)
  LEFT JOIN (SELECT lease_key, arg_max(county, capture_id) AS county FROM county_updates GROUP BY lease_key) cu USING (lease_key)
  LEFT JOIN (SELECT lease_key, arg_max(api_id, capture_id) AS api_id FROM api_updates GROUP BY lease_key) au USING (lease_key)
  LEFT JOIN (SELECT lease_key, arg_max(operator, capture_id) AS operator, arg_max(operator_no, capture_id) AS operator_no
             FROM operator_updates GROUP BY lease_key) ou USING (lease_key)
  LEFT JOIN (SELECT lease_key, arg_max(lat, capture_id) AS lat, arg_max(lon, capture_id) AS lon, arg_max(datum, capture_id) AS datum
             FROM coord_updates GROUP BY lease_key) gu USING (lease_key)
)
SELECT * FROM upserted
