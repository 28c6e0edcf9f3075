-- Operator and field of every month row, set by the first row of its report with six or more cells.
WITH pc AS (
  SELECT capture_id, string_split(body, '<tr')[2:] AS trs
  FROM captures WHERE kind = 'production' AND error IS NULL
), tr AS (
  SELECT capture_id, unnest(trs) AS r, unnest(range(1, len(trs) + 1)) AS i FROM pc
), mr AS (
  SELECT capture_id, i,
    coalesce(strftime(try_strptime(trim(split_part(split_part(r, '<strong>', 2), '</strong>', 1)), '%b %Y'), '%b'), '') AS mon,
    list_transform(
      list_transform(list_filter(string_split(substr(r, strpos(r, '</strong>')), '<td')[2:], lambda x: split_part(x, '>', 2) LIKE '%</td'), lambda x: replace(split_part(x, '>', 2), '</td', '')),
      lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ',', '')) AS cells
  FROM tr
), cr AS (
  SELECT capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1)::INT AS row_pos, cells
  FROM mr WHERE mon <> '' AND len(cells) >= 4
), setter AS (
  SELECT capture_id, arg_min(row_pos, row_pos) AS from_pos, arg_min(cells, row_pos) AS cells
  FROM cr WHERE len(cells) >= 6 GROUP BY capture_id
), carried AS (
  SELECT capture_id, from_pos,
    CASE WHEN cells[5] = '' OR regexp_full_match(cells[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL ELSE cells[5] END AS operator,
    CASE WHEN len(cells) >= 8 THEN nullif(cells[6], '') END AS operator_no,
    CASE WHEN len(cells) >= 8 THEN cells[7] ELSE cells[6] END AS field_raw,
    CASE WHEN len(cells) >= 8 THEN nullif(cells[8], '') END AS field_no
  FROM setter
)
SELECT cr.capture_id, cr.row_pos,
  CASE WHEN cr.row_pos >= c.from_pos THEN c.operator END AS operator,
  CASE WHEN cr.row_pos >= c.from_pos THEN c.operator_no END AS operator_no,
  CASE WHEN cr.row_pos >= c.from_pos AND c.field_raw <> ''
        AND NOT regexp_full_match(c.field_raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN c.field_raw END AS field,
  CASE WHEN cr.row_pos >= c.from_pos THEN c.field_no END AS field_no
FROM cr LEFT JOIN carried c USING (capture_id)
