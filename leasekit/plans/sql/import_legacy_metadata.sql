-- Lease metadata of legacy per-lease documents, unless saved metadata already exists.
WITH docs AS (
  SELECT doc_id, l.key AS lease_key, l.value AS v
  FROM state_docs s, json_each(s.text -> '$.leases') l
  WHERE s.kind = 'lease_state'
), vals AS (
  SELECT doc_id, lease_key, v ->> '$._county' AS county, v ->> '$._api_id' AS api_id, v ->> '$._operator' AS operator,
    v ->> '$._operator_no' AS operator_no, TRY_CAST(v ->> '$._lat' AS DOUBLE) AS lat, TRY_CAST(v ->> '$._lon' AS DOUBLE) AS lon
  FROM docs
), imported AS (
  SELECT * EXCLUDE (doc_id, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lease_key ORDER BY doc_id) AS rn FROM vals
    WHERE county IS NOT NULL OR api_id IS NOT NULL OR operator IS NOT NULL OR lat IS NOT NULL
  ) WHERE rn = 1
)
SELECT lease_key, county, api_id, operator, operator_no, lat, lon, datum FROM lease_metadata
UNION ALL
SELECT lease_key, county, api_id, operator, operator_no, lat, lon, NULL::VARCHAR AS datum FROM imported
WHERE NOT EXISTS (SELECT 1 FROM lease_metadata)
