-- Batches whose documents, as sorted lists of texts, equal an earlier batch of the same model.
WITH b AS (
  SELECT model, id_file, MAX(timestamp_inserted) AS ts, COUNT(*) AS n_docs, list_sort(list(document)) AS docs
  FROM lake_docs WHERE model IS NOT NULL GROUP BY model, id_file
),
ranked AS (
  SELECT *, first_value(id_file) OVER (PARTITION BY model, docs ORDER BY ts, id_file) AS first_id_file FROM b
)
SELECT id_file, model, ts AS timestamp_inserted, first_id_file, n_docs
FROM ranked WHERE id_file <> first_id_file
