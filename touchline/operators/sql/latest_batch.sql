-- Newest batch per model: greatest load time, then greatest batch id.
WITH b AS (
  SELECT model, id_file, MAX(timestamp_inserted) AS ts, COUNT(*) AS n_docs
  FROM lake_docs WHERE model IS NOT NULL GROUP BY 1, 2
)
SELECT model, id_file, ts AS timestamp_inserted, n_docs
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts DESC, id_file DESC) AS r FROM b) x
WHERE r = 1
