-- Lease keys grouped by shared well ids into connected components, labelled by their smallest key.
WITH RECURSIVE links AS (
  SELECT lease_key, api_id FROM lease_metadata WHERE api_id IS NOT NULL
  UNION
  SELECT district || '/' || CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END,
    unnest(list_transform(list_filter(string_split(body, 'leaseDetailAction')[2:], lambda x: split_part(x, '>', 1) LIKE '%apiNo=%'), lambda x: regexp_extract(x, 'apiNo=([0-9]+)', 1)))
  FROM captures
  WHERE kind = 'wellbore' AND error IS NULL AND body IS NOT NULL
    AND NOT contains(body, '<title>Login') AND NOT contains(body, 'Choose an Application')
    AND NOT contains(body, 'No results found') AND district IS NOT NULL AND lease_number IS NOT NULL
), edges AS (
  SELECT DISTINCT a.lease_key AS src, b.lease_key AS dst FROM links a JOIN links b USING (api_id)
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), grp AS (SELECT src AS lease_key, min(dst) AS group_id FROM reach GROUP BY src)
SELECT lease_key, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM grp
