-- County of each lease from its latest county page that names one.
WITH p AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    body_text,
    coalesce(list_filter(list_zip(list_transform(string_split(body, '<td')[2:], lambda x: trim(replace(split_part(x, '>', 2), '</td', ''))), list_transform(string_split(body, '<td')[2:], lambda x: trim(replace(split_part(x, '>', 2), '</td', '')))[2:]), lambda p: regexp_full_match(p[1], '[A-Z][A-Z ]*') AND regexp_full_match(p[2], '[0-9,]+'))[1][1], '') AS cell
  FROM captures WHERE kind = 'county' AND error IS NULL
), direct AS (
  SELECT p.capture_id, p.lease_key, c.county, c.fips FROM p JOIN counties c ON c.county = p.cell
), fallback AS (
  SELECT p.capture_id, p.lease_key, arg_min(c.county, c.fips) AS county, min(c.fips) AS fips
  FROM p JOIN counties c ON contains(p.body_text, c.county)
    AND regexp_matches(p.body_text, regexp_escape(c.county) || '\s*[\d,]')
  WHERE p.capture_id NOT IN (SELECT capture_id FROM direct)
  GROUP BY p.capture_id, p.lease_key
), per_page AS (SELECT * FROM direct UNION ALL SELECT * FROM fallback)
SELECT lease_key, arg_max(county, capture_id) AS county, arg_max(fips, capture_id) AS fips
FROM per_page GROUP BY lease_key
