-- Lease name, lease number, well number and district from each production report header.
SELECT capture_id, request_key,
  CASE WHEN regexp_matches(body, 'Lease Name:\s*[^,]*,')
       THEN regexp_replace(regexp_extract(body, 'Lease Name:\s*([^,]*),', 1), '^\s+|\s+$', '', 'g') END AS name,
  nullif(regexp_extract(body, 'Lease No:\s*(\d+)', 1), '') AS lease_number,
  nullif(regexp_extract(regexp_extract(body, 'Well No:([^\r\n]*)', 1), '^[ \t]*(\d+)', 1), '') AS well_number,
  list_filter(list_transform(list_filter(string_split(body, 'District')[2:], lambda t: regexp_matches(t, '^\s')),
                               lambda t: regexp_replace(t, '^\s+', '')[1:2]), lambda c: regexp_full_match(c, '[0-9][0-9A-Z]'))[1] AS district
FROM captures
WHERE kind = 'production' AND contains(body, 'Lease Name:')
