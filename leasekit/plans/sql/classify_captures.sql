-- Outcome of every fetch attempt from its error, alert and marker text, per page kind.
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
  END AS outcome
FROM captures
