-- Result of every request from its attempts: the first non-retry attempt within the kind's limit, else skip or retry.
WITH c AS (
  SELECT capture_id, request_key, kind, attempt,
    CASE
      WHEN kind = 'search' THEN CASE
        WHEN error IS NOT NULL THEN 'retry'
        WHEN contains(alert_text, 'cannot be less than') THEN 'empty'
        WHEN contains(body, 'Session Timed Out') THEN 'retry'
        WHEN contains(body, 'No Matches Found') THEN 'empty'
        ELSE 'data' END
      WHEN kind = 'production' THEN CASE
        WHEN error IS NOT NULL THEN 'retry'
        WHEN contains(lower(alert_text), 'invalid') OR contains(lower(alert_text), 'not found') THEN 'empty'
        WHEN contains(body, 'Session Timed Out') THEN 'retry'
        WHEN contains(body, 'No Data Found') OR contains(body, 'No Matches Found') THEN 'empty'
        ELSE 'data' END
      WHEN kind = 'wellbore' THEN CASE
        WHEN error IS NOT NULL THEN 'failed'
        WHEN contains(body, '<title>Login') OR contains(body, 'Choose an Application') THEN 'failed'
        WHEN contains(body, 'No results found') THEN 'empty'
        ELSE 'data' END
      ELSE CASE WHEN error IS NOT NULL THEN 'failed' ELSE 'data' END
    END AS outcome,
    CASE kind WHEN 'search' THEN 3 WHEN 'production' THEN 2 ELSE 1 END AS lim
  FROM captures
), w AS (SELECT * FROM c WHERE attempt <= lim)
SELECT request_key, any_value(kind) AS kind,
  coalesce(arg_min(outcome, (attempt, capture_id)) FILTER (WHERE outcome <> 'retry'),
           CASE WHEN count(*) >= any_value(lim) THEN 'skip' ELSE 'retry' END) AS outcome,
  arg_min(capture_id, (attempt, capture_id)) FILTER (WHERE outcome <> 'retry') AS capture_id,
  count(*) AS attempts
FROM w GROUP BY request_key
