-- Lease list of district roster captures, one row per roster line, repeats kept.
WITH l AS (
  SELECT capture_id, district, string_split_regex(body_text, '\r\n|\n|\r') AS ls
  FROM captures WHERE kind = 'roster' AND error IS NULL
), x AS (
  SELECT capture_id, district, unnest(range(1, len(ls) + 1))::INT AS line_no,
         regexp_replace(unnest(ls), '^\s+|\s+$', '', 'g') AS line
  FROM l
), m AS (
  SELECT capture_id, district, line_no,
    regexp_extract(line, '^[A-Z]+\s+([0-9]+)\s+(.+?)\s+([0-9]{8})\s+(.+)$', ['num', 'name', 'fno', 'rest']) AS h,
    regexp_extract(h['rest'], '^(.+?)\s+([0-9]{1,3})\s+(.+)$', ['fname', 'cno', 'county']) AS c,
    struct_pack(t := line[:3], num := h['num'], name := h['name'], fno := h['fno'], fname := c['fname'], cno := c['cno'], county := c['county']) AS g
  FROM x
  WHERE (starts_with(line, 'OIL ') OR starts_with(line, 'GAS ')) AND NOT contains(line, 'LEASES AND GAS WELLS BY')
)
SELECT capture_id, line_no, g.num AS lease_number, district,
  regexp_replace(g.name, '^\s+|\s+$', '', 'g') AS name,
  CASE WHEN g.t = 'OIL' THEN 'Oil' ELSE 'Gas' END AS well_type,
  g.fno AS field_no, g.fname AS field_name, g.cno AS county_no, g.county AS county
FROM m
WHERE g.cno <> '' AND regexp_replace(g.name, '^\s+|\s+$', '', 'g') <> ''
