-- Captured month rows whose month is not yet held; one row per lease and month, lowest capture id then page position.
WITH cl AS (
  SELECT capture_id, request_key, attempt, district, lease_number, body,
    CASE WHEN error IS NOT NULL THEN 'retry'
      WHEN contains(lower(alert_text), 'invalid') OR contains(lower(alert_text), 'not found') THEN 'empty'
      WHEN contains(body, 'Session Timed Out') THEN 'retry'
      WHEN contains(body, 'No Data Found') OR contains(body, 'No Matches Found') THEN 'empty'
      ELSE 'data' END AS outcome
  FROM captures WHERE kind = 'production' AND attempt <= 2
), chosen AS (
  SELECT request_key, arg_min(capture_id, (attempt, capture_id)) AS capture_id,
         arg_min(outcome, (attempt, capture_id)) AS outcome
  FROM cl WHERE outcome <> 'retry' GROUP BY request_key
), pc AS (
  SELECT cl.capture_id, cl.request_key,
    cl.district || '/' || CASE WHEN ltrim(cl.lease_number, '0') = '' THEN '0' ELSE ltrim(cl.lease_number, '0') END AS lease_key,
    regexp_extract_all(cl.body, '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
  FROM cl JOIN chosen ch ON ch.capture_id = cl.capture_id WHERE ch.outcome = 'data'
), tr AS (
  SELECT capture_id, request_key, lease_key, unnest(trs) AS r, unnest(range(1, len(trs) + 1)) AS i FROM pc
), mr AS (
  SELECT capture_id, request_key, lease_key, i,
    coalesce(strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%b'), '') AS mon,
    strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%Y') AS yr,
    list_transform(
      list_transform(list_filter(string_split(substr(r, strpos(r, '</strong>')), '<td')[2:], lambda x: split_part(x, '>', 2) LIKE '%</td'), lambda x: replace(split_part(x, '>', 2), '</td', '')),
      lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ',', '')) AS cells
  FROM tr
), rows_ AS (
  SELECT capture_id, request_key, lease_key, (row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1)::INT AS row_pos,
    yr::INT AS year,
    list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], mon) AS month,
    cells
  FROM mr WHERE mon <> '' AND len(cells) >= 4
)
, held AS (SELECT lease_key, year, bit_or(month_mask) AS mask FROM month_masks GROUP BY lease_key, year)
, fresh AS (
  SELECT r.* FROM rows_ r LEFT JOIN held h ON h.lease_key = r.lease_key AND h.year = r.year
  WHERE h.mask IS NULL OR (h.mask >> (r.month - 1)) & 1 = 0
), v AS (
  SELECT *, list_transform(cells[1:4], lambda c: CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN c::DOUBLE ELSE 0.0 END) AS vol,
    row_number() OVER (PARTITION BY lease_key, year, month ORDER BY capture_id, row_pos) AS rn
  FROM fresh
)
SELECT lease_key, make_date(year, month, 1) AS period, capture_id,
  vol[1] AS gas_production, vol[2] AS gas_disposition, vol[3] AS oil_production, vol[4] AS oil_disposition
FROM v WHERE rn = 1
