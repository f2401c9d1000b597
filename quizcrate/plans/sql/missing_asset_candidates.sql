SELECT name AS asset_name, n_owners, count(a.asset_name) AS n_candidates, min(a.asset_name) AS candidate
FROM (SELECT asset_name AS name, count(*) AS n_owners FROM missing_assets GROUP BY ALL)
LEFT JOIN (SELECT * FROM asset WHERE content IS NOT NULL) a
  ON lower(split_part(name, '.', 1))
   = translate(split_part(a.asset_name, '.', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY name, n_owners
