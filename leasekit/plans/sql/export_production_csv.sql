-- New enriched monthly rows of one incremental run in the 20 text columns of the production CSV.
SELECT api_number,
  lease_number,
  lease_name,
  well_number,
  district,
  county,
  CASE WHEN latitude IS NOT NULL THEN regexp_replace(regexp_replace(CAST(CAST(latitude AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '.0') END AS latitude,
  CASE WHEN longitude IS NOT NULL THEN regexp_replace(regexp_replace(CAST(CAST(longitude AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '.0') END AS longitude,
  well_type,
  operator,
  operator_no,
  field,
  field_no,
  strftime(period, '%b %Y') AS date,
  strftime(period, '%b') AS month,
  strftime(period, '%Y') AS year,
  CASE WHEN gas_production IS NOT NULL THEN regexp_replace(regexp_replace(CAST(CAST(gas_production AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '.0') END AS gas_production,
  CASE WHEN gas_disposition IS NOT NULL THEN regexp_replace(regexp_replace(CAST(CAST(gas_disposition AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '.0') END AS gas_disposition,
  CASE WHEN oil_production IS NOT NULL THEN regexp_replace(regexp_replace(CAST(CAST(oil_production AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '.0') END AS oil_production,
  CASE WHEN oil_disposition IS NOT NULL THEN regexp_replace(regexp_replace(CAST(CAST(oil_disposition AS DECIMAL(38,12)) AS VARCHAR), '0+$', ''), '\.$', '.0') END AS oil_disposition
FROM (
WITH pc AS (
  SELECT capture_id, request_key, district, lease_number, well_type, fetched_at,
    district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    string_split(body, '<tr')[2:] AS trs
  FROM captures WHERE kind = 'production' AND error IS NULL
), tr AS (
  SELECT capture_id, request_key, district, lease_number, well_type, fetched_at, lease_key,
    unnest(trs) AS r, unnest(range(1, len(trs) + 1)) AS i FROM pc
), mr AS (
  SELECT * EXCLUDE (r),
    coalesce(strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%b'), '') AS mon,
    strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%Y') AS yr,
    list_transform(
      list_transform(list_filter(string_split(substr(r, strpos(r, '</strong>')), '<td')[2:], lambda x: split_part(x, '>', 2) LIKE '%</td'), lambda x: replace(split_part(x, '>', 2), '</td', '')),
      lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ',', '')) AS cells
  FROM tr
), cr AS (
  SELECT * EXCLUDE (mon, yr, i), (row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1)::INT AS row_pos,
    make_date(yr::INT, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], mon), 1) AS period,
    list_transform(cells[1:4], lambda c: CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN c::DOUBLE ELSE 0.0 END) AS vol
  FROM mr WHERE mon <> '' AND len(cells) >= 4
), setter AS (
  SELECT capture_id, arg_min(row_pos, row_pos) AS from_pos, arg_min(cells, row_pos) AS sc
  FROM cr WHERE len(cells) >= 6 GROUP BY capture_id
), carried AS (
  SELECT capture_id, from_pos,
    CASE WHEN sc[5] = '' OR regexp_full_match(sc[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL ELSE sc[5] END AS operator,
    CASE WHEN len(sc) >= 8 THEN nullif(sc[6], '') END AS operator_no,
    CASE WHEN len(sc) >= 8 THEN sc[7] ELSE sc[6] END AS field_raw,
    CASE WHEN len(sc) >= 8 THEN nullif(sc[8], '') END AS field_no
  FROM setter
), month_rows AS (
  SELECT cr.*,
    CASE WHEN cr.row_pos >= c.from_pos THEN c.operator END AS operator,
    CASE WHEN cr.row_pos >= c.from_pos THEN c.operator_no END AS operator_no,
    CASE WHEN cr.row_pos >= c.from_pos AND c.field_raw <> ''
          AND NOT regexp_full_match(c.field_raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN c.field_raw END AS field,
    CASE WHEN cr.row_pos >= c.from_pos THEN c.field_no END AS field_no
  FROM cr LEFT JOIN carried c USING (capture_id)
)
, cl AS (
  SELECT capture_id, request_key, attempt,
    CASE WHEN error IS NOT NULL THEN 'retry'
      WHEN contains(lower(alert_text), 'invalid') OR contains(lower(alert_text), 'not found') THEN 'empty'
      WHEN contains(body, 'Session Timed Out') THEN 'retry'
      WHEN contains(body, 'No Data Found') OR contains(body, 'No Matches Found') THEN 'empty'
      ELSE 'data' END AS outcome
  FROM captures WHERE kind = 'production' AND attempt <= 2
), chosen AS (
  SELECT arg_min(capture_id, (attempt, capture_id)) AS capture_id, arg_min(outcome, (attempt, capture_id)) AS outcome
  FROM cl WHERE outcome <> 'retry' GROUP BY request_key
), headers AS (
  SELECT capture_id,
    CASE WHEN regexp_matches(body, 'Lease Name:\s*[^,]*,')
         THEN regexp_replace(regexp_extract(body, 'Lease Name:\s*([^,]*),', 1), '^\s+|\s+$', '', 'g') END AS lease_name,
    nullif(regexp_extract(body, 'Lease No:\s*(\d+)', 1), '') AS h_lease_number,
    nullif(regexp_extract(regexp_extract(body, 'Well No:([^\r\n]*)', 1), '^[ \t]*(\d+)', 1), '') AS well_number,
    list_filter(list_transform(list_filter(string_split(body, 'District')[2:], lambda t: regexp_matches(t, '^\s')),
                               lambda t: regexp_replace(t, '^\s+', '')[1:2]), lambda c: regexp_full_match(c, '[0-9][0-9A-Z]'))[1] AS h_district
  FROM captures WHERE kind = 'production' AND contains(body, 'Lease Name:')
)
, county_pages AS (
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
, held AS (SELECT lease_key, year, bit_or(month_mask) AS mask FROM month_masks GROUP BY lease_key, year)
, candidates AS (
  SELECT r.* FROM month_rows r JOIN chosen ch ON ch.capture_id = r.capture_id
  LEFT JOIN held h ON h.lease_key = r.lease_key AND h.year = year(r.period)
  WHERE ch.outcome = 'data' AND (h.mask IS NULL OR (h.mask >> (month(r.period) - 1)) & 1 = 0)
)
, firsts AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.lease_key, r.period ORDER BY r.capture_id, r.row_pos) AS rn
    FROM candidates r
  ) WHERE rn = 1
), j AS (
  SELECT f.*, h.lease_name, h.h_lease_number, h.well_number, h.h_district,
    u.county AS m_county, u.lat, u.lon, u.datum AS m_datum, u.operator AS m_operator, u.operator_no AS m_operator_no, c.fips
  FROM firsts f LEFT JOIN headers h USING (capture_id)
  LEFT JOIN upserted u USING (lease_key)
  LEFT JOIN counties c ON c.county = upper(u.county)
)
SELECT lease_key, period,
  CASE WHEN fips IS NOT NULL THEN '42' || fips || lpad(coalesce(h_lease_number, ''), greatest(6, length(coalesce(h_lease_number, '')))::INT, '0')
       || lpad(coalesce(well_number, ''), greatest(2, length(coalesce(well_number, '')))::INT, '0') END AS api_number,
  h_lease_number AS lease_number, lease_name, well_number, h_district AS district, m_county AS county,
  lat AS latitude, lon AS longitude, m_datum AS datum, well_type,
  CASE WHEN operator IS NOT NULL THEN operator ELSE m_operator END AS operator,
  CASE WHEN operator IS NOT NULL THEN operator_no ELSE m_operator_no END AS operator_no,
  field, field_no, vol[1] AS gas_production, vol[2] AS gas_disposition, vol[3] AS oil_production, vol[4] AS oil_disposition
FROM j
) p
