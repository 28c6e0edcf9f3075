-- Land office coordinates: the number pair right after the first Lat/Lon label; NAD27 when the page says so.
WITH p AS (
  SELECT capture_id, api_number, body,
    regexp_extract(body, '(?is)Lat/Lon:(.*)$', 1) AS after
  FROM captures WHERE kind = 'land' AND error IS NULL AND regexp_matches(body, '(?i)Lat/Lon:')
), m AS (
  SELECT *, regexp_extract(after, '(?s)^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*/\s*([+-]?(?:\d+\.?\d*|\.\d+))', 1) AS a,
            regexp_extract(after, '(?s)^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*/\s*([+-]?(?:\d+\.?\d*|\.\d+))', 2) AS b
  FROM p
)
SELECT capture_id, api_number, a::DOUBLE AS latitude, b::DOUBLE AS longitude,
  CASE WHEN contains(body, 'NAD27') THEN 'NAD27' ELSE 'NAD83' END AS datum
FROM m WHERE a <> ''
