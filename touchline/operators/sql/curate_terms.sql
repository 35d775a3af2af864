-- The terms table after merging the newest INVEST batch (unchanged when it is bad).
WITH docs AS (
  SELECT id_file, timestamp_inserted, document, json_type(try_cast(document AS JSON)) = 'OBJECT' AS is_obj
  FROM lake_docs WHERE model = 'INVEST'
),
newest AS (
  SELECT id_file FROM (SELECT id_file, MAX(timestamp_inserted) AS ts FROM docs GROUP BY id_file)
  ORDER BY ts DESC, id_file DESC LIMIT 1
),
f AS (
  SELECT *, CASE WHEN is_obj THEN json_extract_string(document, '$."Team"') END AS team_text,
            CASE WHEN is_obj THEN json_extract_string(document, '$."Profit per goal"') END AS prof,
            CASE WHEN is_obj THEN json_extract_string(document, '$."Investment required"') END AS inv
  FROM docs WHERE id_file IN (SELECT id_file FROM newest)
),
c AS (
  SELECT trim(team_text, ' ') AS team,
         TRY_CAST(trim(replace(replace(prof, '$', ''), ',', '')) AS DECIMAL(18, 2)) AS profit,
         TRY_CAST(trim(replace(replace(inv, '$', ''), ',', '')) AS DECIMAL(18, 2)) AS investment,
         NOT is_obj
           OR (prof IS NOT NULL AND TRY_CAST(trim(replace(replace(prof, '$', ''), ',', '')) AS DECIMAL(18, 2)) IS NULL)
           OR (inv IS NOT NULL AND TRY_CAST(trim(replace(replace(inv, '$', ''), ',', '')) AS DECIMAL(18, 2)) IS NULL) AS rejected
  FROM f
),
bad AS (
  SELECT (SELECT COUNT(*) FROM c WHERE rejected) > 0
      OR (SELECT COUNT(*) FROM (SELECT 1 FROM c WHERE NOT rejected AND team IS NOT NULL GROUP BY team HAVING COUNT(*) > 1) d) > 0 AS is_bad
),
parsed AS (SELECT team, profit, investment FROM c WHERE NOT rejected AND NOT (SELECT is_bad FROM bad))
SELECT s.team, coalesce(p.profit, s.profit) AS profit, coalesce(p.investment, s.investment) AS investment
FROM sponsor_terms s LEFT JOIN parsed p ON s.team = p.team
UNION ALL
SELECT p.team, p.profit, p.investment FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM sponsor_terms s WHERE s.team = p.team)
