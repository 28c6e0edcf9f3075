-- One volume row per month row of every production report fetched without error.
WITH pc AS (
  SELECT capture_id, string_split(body, '<tr')[2:] AS trs
  FROM captures WHERE kind = 'production' AND error IS NULL
), tr AS (
  SELECT capture_id, unnest(trs) AS r, unnest(range(1, len(trs) + 1)) AS i FROM pc
), mr AS (
  SELECT capture_id, i,
    coalesce(strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%b'), '') AS mon,
    strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%Y') AS yr,
    list_transform(
      list_transform(list_filter(string_split(substr(r, strpos(r, '</strong>')), '<td')[2:], lambda x: split_part(x, '>', 2) LIKE '%</td'), lambda x: replace(split_part(x, '>', 2), '</td', '')),
      lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ',', '')) AS cells
  FROM tr
), cr AS (
  SELECT capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1)::INT AS row_pos,
    make_date(yr::INT, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], mon), 1) AS period,
    cells
  FROM mr WHERE mon <> '' AND len(cells) >= 4
), v AS (
  SELECT capture_id, row_pos, period, cells,
    list_transform(cells[1:4], lambda c: regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS ok
  FROM cr
)
SELECT capture_id, row_pos, period,
  CASE WHEN ok[1] THEN cells[1]::DOUBLE ELSE 0.0 END AS gas_production,
  CASE WHEN ok[2] THEN cells[2]::DOUBLE ELSE 0.0 END AS gas_disposition,
  CASE WHEN ok[3] THEN cells[3]::DOUBLE ELSE 0.0 END AS oil_production,
  CASE WHEN ok[4] THEN cells[4]::DOUBLE ELSE 0.0 END AS oil_disposition,
  NOT (ok[1] AND ok[2] AND ok[3] AND ok[4]) AS volumes_coerced,
  len(cells)::INT AS n_cells
FROM v
