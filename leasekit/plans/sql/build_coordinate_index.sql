-- Well coordinate index of the disclosure filings: the first complete filing per well number.
WITH c AS (
  SELECT row_no,
    trim(regexp_replace(APINumber, '^\s+|\s+$', '', 'g'), '"') AS api_number,
    trim(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '"') AS lat,
    trim(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '"') AS lon
  FROM disclosures
), ok AS (
  SELECT * FROM c WHERE api_number <> '' AND regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)')
    AND regexp_full_match(lon, '[+-]?(\d+\.?\d*|\.\d+)')
)
SELECT api_number, arg_min(lat, row_no)::DOUBLE AS latitude, arg_min(lon, row_no)::DOUBLE AS longitude, min(row_no) AS row_no
FROM ok GROUP BY api_number
