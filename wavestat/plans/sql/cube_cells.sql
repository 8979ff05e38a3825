-- Data elements of the cubes with dimension codes and names by the role each file's label row gives them.
WITH r AS (/*cube_raw_load*/),
roles AS (
  SELECT file_id, CASE WHEN contains(lower(D1N), 'state') OR contains(lower(D1N), 'country') THEN 'territory' WHEN D1N = 'Variable' THEN 'variable' WHEN D1N IN ('Year', 'Quarter') THEN 'period' ELSE 'class' END AS r1, CASE WHEN contains(lower(D2N), 'state') OR contains(lower(D2N), 'country') THEN 'territory' WHEN D2N = 'Variable' THEN 'variable' WHEN D2N IN ('Year', 'Quarter') THEN 'period' ELSE 'class' END AS r2, CASE WHEN contains(lower(D3N), 'state') OR contains(lower(D3N), 'country') THEN 'territory' WHEN D3N = 'Variable' THEN 'variable' WHEN D3N IN ('Year', 'Quarter') THEN 'period' ELSE 'class' END AS r3, CASE WHEN contains(lower(D4N), 'state') OR contains(lower(D4N), 'country') THEN 'territory' WHEN D4N = 'Variable' THEN 'variable' WHEN D4N IN ('Year', 'Quarter') THEN 'period' ELSE 'class' END AS r4
  FROM r WHERE position = 0
)
SELECT r.file_id, r.cube_name, r.position, r.NC, r.V, trim(r.V) AS s,
  CASE 'territory' WHEN r1 THEN D1C WHEN r2 THEN D2C WHEN r3 THEN D3C WHEN r4 THEN D4C END AS territory_code,
  CASE 'territory' WHEN r1 THEN D1N WHEN r2 THEN D2N WHEN r3 THEN D3N WHEN r4 THEN D4N END AS territory_name,
  CASE 'variable' WHEN r1 THEN D1C WHEN r2 THEN D2C WHEN r3 THEN D3C WHEN r4 THEN D4C END AS variable_code,
  CASE 'period' WHEN r1 THEN D1C WHEN r2 THEN D2C WHEN r3 THEN D3C WHEN r4 THEN D4C END AS period_code,
  CASE 'class' WHEN r1 THEN D1C WHEN r2 THEN D2C WHEN r3 THEN D3C WHEN r4 THEN D4C END AS class_code,
  CASE 'class' WHEN r1 THEN D1N WHEN r2 THEN D2N WHEN r3 THEN D3N WHEN r4 THEN D4N END AS class_name
FROM r JOIN roles USING (file_id) WHERE r.position > 0
