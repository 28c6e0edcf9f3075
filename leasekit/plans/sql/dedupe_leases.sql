-- One row per lease of the search hits: the hit of the lowest capture id, then page position, wins.
WITH p AS (
  SELECT capture_id, pattern, body
  FROM captures
  WHERE kind = 'search' AND error IS NULL AND alert_text IS NULL
), v AS (
  SELECT capture_id, pattern, i, string_split(value, '^') AS v
  FROM (SELECT capture_id, pattern, unnest(regexp_extract_all(body, 'value="([^"]*)"', 1)) AS value,
               unnest(range(len(regexp_extract_all(body, 'value="')))) AS i FROM p)
), o AS (
  SELECT capture_id, pattern, i, v[1] AS n, v[3] AS name, CASE v[5] WHEN 'O' THEN 'Oil' ELSE 'Gas' END AS well_type, v[7] AS district
  FROM v
  WHERE len(v) >= 9 AND [v[2], v[4], v[6], v[8]] = ['0', '1', '2', '3'] AND v[3] <> '' AND v[5] IN ('O', 'G')
    AND regexp_full_match(v[1], '[0-9]+') AND regexp_full_match(v[7], '[0-9][0-9A-Z]')
), s AS (
  SELECT capture_id, pattern, i, string_split(split_part(t, '):', 1), '-') AS c, substr(t, strpos(t, '):') + 2) AS rest
  FROM (SELECT capture_id, pattern, unnest(string_split(body, '(')) AS t, unnest(range(len(string_split(body, '(')))) AS i FROM p)
  WHERE i > 0 AND contains(t, '):')
), h AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY i) - 1 AS position FROM (
  SELECT * FROM o
  UNION ALL
  SELECT capture_id, pattern, i, c[2], string_split_regex(rest, '[^A-Z0-9\s]')[1], 'Unknown', c[1]
  FROM s
  WHERE len(c) = 2 AND regexp_full_match(c[1], '[0-9][0-9A-Z]') AND regexp_full_match(c[2], '[0-9]+')
    AND capture_id NOT IN (SELECT capture_id FROM o))
), k AS (
  SELECT capture_id, position, pattern, district, well_type,
    CASE WHEN ltrim(n, '0') = '' THEN '0' ELSE ltrim(n, '0') END AS lease_number,
    regexp_replace(name, '^\s+|\s+$', '', 'g') AS name
  FROM h
)
SELECT lease_number, district, name, well_type, pattern FROM (
  SELECT *, row_number() OVER (PARTITION BY district, lease_number ORDER BY capture_id, position) AS rn FROM k
) WHERE rn = 1
