SELECT * FROM delivery_feed
WHERE type IN ('forwardtoafriend') AND delivery_id IS NOT NULL AND delivery_id <> ''
  AND start >= TIMESTAMP '2024-01-01 00:00:00' AND start < TIMESTAMP '2024-04-01 00:00:00'
