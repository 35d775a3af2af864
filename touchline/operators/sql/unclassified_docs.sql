-- Lake rows without a usable model tag, with a guess from their keys.
WITH d AS (
  SELECT *, CASE WHEN json_type(try_cast(document AS JSON)) = 'OBJECT' THEN json_keys(document) END AS keys
  FROM lake_docs WHERE model IS NULL OR model NOT IN ('LEAGUE', 'INVEST')
)
SELECT id_file, document, timestamp_inserted, model,
       CASE WHEN coalesce(list_contains(keys, 'Team 1') AND list_contains(keys, 'Team 2'), false) THEN 'LEAGUE'
            WHEN coalesce(list_contains(keys, 'Team') AND list_contains(keys, 'Profit per goal'), false) THEN 'INVEST' END AS guess
FROM d
