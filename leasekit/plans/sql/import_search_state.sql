-- Done searches of legacy discovery checkpoints (JSON maps of district to pattern list).
WITH e AS (
  SELECT j.key AS district, j.value AS v
  FROM state_docs s, json_each(s.text) j
  WHERE s.kind = 'search_state'
), items AS (
  SELECT district, i.value AS item FROM e, json_each(e.v) i WHERE json_type(e.v) = 'ARRAY'
)
SELECT DISTINCT district, item ->> '$' AS pattern FROM items WHERE json_type(item) = 'VARCHAR'
