-- Well numbers to look up: trimmed, blanks dropped, non-digits removed, duplicates kept, in input order.
SELECT row_number() OVER (ORDER BY row_no) AS seq,
  regexp_replace(regexp_replace(api_number, '^\s+|\s+$', '', 'g'), '[^0-9]', '', 'g') AS api_number
FROM api_list WHERE regexp_replace(api_number, '^\s+|\s+$', '', 'g') <> ''
