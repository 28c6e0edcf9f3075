-- Per operator, by each lease's latest operator: leases, districts, all numbers seen with the name, latest month's volumes.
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
, cap_ops AS (
  SELECT DISTINCT r.lease_key, r.capture_id, c.operator, c.operator_no
  FROM month_rows r JOIN carried c USING (capture_id) WHERE c.operator IS NOT NULL
), page_op AS (
  SELECT lease_key, arg_max(operator, capture_id) AS operator FROM cap_ops WHERE lease_key IS NOT NULL GROUP BY lease_key
), lease_op AS (
  SELECT lease_key, operator FROM page_op
  UNION ALL
  SELECT m.lease_key, m.operator FROM lease_metadata m
  WHERE m.operator IS NOT NULL AND NOT EXISTS (SELECT 1 FROM page_op p WHERE p.lease_key = m.lease_key)
), numbers AS (
  SELECT operator, list_sort(list_distinct(list(operator_no))) AS operator_nos
  FROM (SELECT operator, operator_no FROM cap_ops UNION ALL SELECT operator, operator_no FROM lease_metadata)
  WHERE operator_no IS NOT NULL GROUP BY operator
), latest AS (
  SELECT lease_key, period, arg_max(vol, (capture_id, row_pos)) AS vol FROM month_rows GROUP BY lease_key, period
), by_month AS (
  SELECT o.operator, l.period, sum(l.vol[1]) AS gas, sum(l.vol[3]) AS oil
  FROM latest l JOIN lease_op o USING (lease_key) GROUP BY o.operator, l.period
), newest AS (
  SELECT operator, max(period) AS period, arg_max(gas, period) AS gas, arg_max(oil, period) AS oil FROM by_month GROUP BY operator
), counts AS (
  SELECT operator, count(DISTINCT lease_key) AS leases, count(DISTINCT split_part(lease_key, '/', 1)) AS districts
  FROM lease_op GROUP BY operator
)
SELECT c.operator, c.leases, c.districts, coalesce(n.operator_nos, []) AS operator_nos,
  w.period AS latest_period, w.gas AS gas_production, w.oil AS oil_production
FROM counts c LEFT JOIN numbers n USING (operator) LEFT JOIN newest w USING (operator)
