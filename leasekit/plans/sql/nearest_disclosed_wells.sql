-- The nearest well of the disclosure index for every lease with coordinates, by comparing them all.
WITH f AS (
  SELECT row_no,
    regexp_replace(regexp_replace(APINumber, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS api_number,
    regexp_replace(regexp_replace(Latitude, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS lat,
    regexp_replace(regexp_replace(Longitude, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g') AS lon
  FROM disclosures
), w AS (
  SELECT api_number, arg_min(lat::DOUBLE, row_no) AS lat, arg_min(lon::DOUBLE, row_no) AS lon
  FROM f
  WHERE api_number <> '' AND regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(lon, '[+-]?(\d+\.?\d*|\.\d+)')
  GROUP BY api_number
), d AS (
  SELECT l.lease_key, w.api_number,
    2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(w.lat - l.lat) / 2), 2)
      + cos(radians(l.lat)) * cos(radians(w.lat)) * pow(sin(radians(w.lon - l.lon) / 2), 2)))) AS km
  FROM lease_metadata l, w
  WHERE l.lat BETWEEN -90 AND 90 AND l.lon BETWEEN -180 AND 180 AND w.lat BETWEEN -90 AND 90 AND w.lon BETWEEN -180 AND 180
)
SELECT lease_key, api_number, round(km, 3) AS distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY lease_key ORDER BY km, api_number) AS rn FROM d)
WHERE rn = 1
