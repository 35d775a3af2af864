-- Top-level keys per model: documents holding them, JSON nulls, batches.
WITH d AS (
  SELECT model, id_file, document, list_distinct(json_keys(document)) AS keys
  FROM lake_docs WHERE json_type(try_cast(document AS JSON)) = 'OBJECT'
),
f AS (SELECT model, id_file, document, unnest(keys) AS field FROM d)
SELECT model, field, COUNT(*) AS n_docs,
       COUNT(*) FILTER (WHERE json_type(json_extract(document, '$."' || field || '"')) = 'NULL') AS n_null,
       COUNT(DISTINCT id_file) AS n_batches
FROM f GROUP BY model, field
