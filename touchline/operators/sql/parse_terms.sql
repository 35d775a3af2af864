-- Typed terms of every INVEST document that parses: team trimmed of spaces,
-- amounts without '$' and ',' read as exact decimals.
WITH d AS (
  SELECT id_file, document,
         json_extract_string(document, '$."Team"') AS team_text,
         json_extract_string(document, '$."Profit per goal"') AS profit_text,
         json_extract_string(document, '$."Investment required"') AS investment_text
  FROM lake_docs WHERE model = 'INVEST' AND json_type(try_cast(document AS JSON)) = 'OBJECT'
)
SELECT id_file, trim(team_text, ' ') AS team,
       TRY_CAST(trim(replace(replace(profit_text, '$', ''), ',', '')) AS DECIMAL(18, 2)) AS profit,
       TRY_CAST(trim(replace(replace(investment_text, '$', ''), ',', '')) AS DECIMAL(18, 2)) AS investment
FROM d
WHERE (profit_text IS NULL OR TRY_CAST(trim(replace(replace(profit_text, '$', ''), ',', '')) AS DECIMAL(18, 2)) IS NOT NULL)
  AND (investment_text IS NULL OR TRY_CAST(trim(replace(replace(investment_text, '$', ''), ',', '')) AS DECIMAL(18, 2)) IS NOT NULL)
