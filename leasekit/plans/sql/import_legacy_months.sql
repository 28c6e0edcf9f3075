-- Saved month masks plus legacy month lists for lease years not saved yet; the lowest document wins.
WITH docs AS (
  SELECT doc_id, l.key AS lease_key, l.value AS lease
  FROM state_docs s, json_each(s.text -> '$.leases') l
  WHERE s.kind = 'lease_state'
), years AS (
  SELECT doc_id, lease_key, y.key AS ykey, y.value AS months
  FROM docs, json_each(docs.lease) y
  WHERE regexp_full_match(y.key, '[0-9]+') AND json_type(y.value) = 'ARRAY'
), legacy AS (
  SELECT doc_id, lease_key, ykey::INT AS year,
    coalesce(bit_or(CASE WHEN json_type(m.value) = 'VARCHAR'
      AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m.value ->> '$') > 0
      THEN 1 << (list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m.value ->> '$') - 1) END), 0)::INT AS month_mask
  FROM years LEFT JOIN json_each(years.months) m ON true
  GROUP BY doc_id, lease_key, ykey
)
, imported AS (
  SELECT lease_key, year, arg_min(month_mask, doc_id) AS month_mask FROM legacy WHERE month_mask <> 0 GROUP BY lease_key, year
)
SELECT lease_key, year, month_mask FROM month_masks
UNION ALL
SELECT i.lease_key, i.year, i.month_mask FROM imported i
WHERE NOT EXISTS (SELECT 1 FROM month_masks m WHERE m.lease_key = i.lease_key AND m.year = i.year)
