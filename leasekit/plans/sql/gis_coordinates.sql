-- Map page coordinates: the complete NAD83 pair, else the complete NAD27 pair, with its datum.
WITH p AS (
  SELECT capture_id, district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_key,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LAT (NAD83)', 2), '<td', 2), '>', 2), '<', 1)) AS lat83,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LONG (NAD83)', 2), '<td', 2), '>', 2), '<', 1)) AS lon83,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LAT (NAD27)', 2), '<td', 2), '>', 2), '<', 1)) AS lat27,
    trim(split_part(split_part(split_part(split_part(body, 'GIS LONG (NAD27)', 2), '<td', 2), '>', 2), '<', 1)) AS lon27
  FROM captures WHERE kind = 'gis' AND error IS NULL
), ok AS (
  SELECT *,
    regexp_full_match(lat83, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(lon83, '[+-]?(\d+\.?\d*|\.\d+)') AS has83,
    regexp_full_match(lat27, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(lon27, '[+-]?(\d+\.?\d*|\.\d+)') AS has27
  FROM p
)
SELECT capture_id, lease_key,
  CASE WHEN has83 THEN lat83 ELSE lat27 END::DOUBLE AS lat,
  CASE WHEN has83 THEN lon83 ELSE lon27 END::DOUBLE AS lon,
  CASE WHEN has83 THEN 'NAD83' ELSE 'NAD27' END AS datum
FROM ok WHERE has83 OR has27
