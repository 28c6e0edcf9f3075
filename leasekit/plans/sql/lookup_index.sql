-- Listed well numbers looked up in the disclosure index after keeping digits and left-padding to 14.
WITH idx_c AS (
  SELECT row_no,
    trim(regexp_replace(APINumber, '^\s+|\s+$', '', 'g'), '"') AS api_number,
    trim(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '"') AS lat,
    trim(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '"') AS lon
  FROM disclosures
), idx AS (
  SELECT api_number, arg_min(lat, row_no)::DOUBLE AS latitude, arg_min(lon, row_no)::DOUBLE AS longitude
  FROM idx_c WHERE api_number <> '' AND regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)')
    AND regexp_full_match(lon, '[+-]?(\d+\.?\d*|\.\d+)')
  GROUP BY api_number
)
, a AS (
  SELECT row_no, regexp_replace(regexp_replace(api_number, '^\s+|\s+$', '', 'g'), '[^0-9]', '', 'g') AS d
  FROM api_list WHERE regexp_replace(api_number, '^\s+|\s+$', '', 'g') <> ''
)
SELECT a.row_no, lpad(a.d, greatest(14, length(a.d))::INT, '0') AS key, i.latitude, i.longitude
FROM a LEFT JOIN idx i ON i.api_number = lpad(a.d, greatest(14, length(a.d))::INT, '0')
