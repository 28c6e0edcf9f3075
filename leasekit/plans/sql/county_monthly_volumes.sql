-- Gas and oil volume totals per county and month over the latest captured figures of every lease.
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
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lease_key, period ORDER BY capture_id DESC, row_pos DESC) AS rn FROM month_rows) WHERE rn = 1)
SELECT m.county, l.period, count(DISTINCT l.lease_key) AS leases,
  sum(vol[1]) AS gas_production, sum(vol[2]) AS gas_disposition, sum(vol[3]) AS oil_production, sum(vol[4]) AS oil_disposition
FROM latest l LEFT JOIN lease_metadata m USING (lease_key)
GROUP BY m.county, l.period
