-- The clean respondent table: one row per (wave, response_id) with canonical work mode,
-- scope flags, size band, experience band and validated numbers.
WITH waves AS (
  SELECT DISTINCT wave FROM survey_responses
), rules AS (
  SELECT CAST(wave AS INTEGER) AS wave, source_label, canonical_label, lower(comparable) = 'true' AS comparable
  FROM mode_crosswalk WHERE wave <> 'all'
  UNION ALL
  SELECT w.wave, m.source_label, m.canonical_label, lower(m.comparable) = 'true'
  FROM mode_crosswalk m JOIN waves w ON m.wave = 'all'
), raw AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY wave, response_id ORDER BY ingested_at) = 1
), t AS (
  SELECT wave, response_id,
    CASE WHEN trim(employment) IN ('', 'NA') THEN NULL ELSE replace(replace(employment, '‘', ''''), '’', '''') END AS emp,
    CASE WHEN trim(work_mode) IN ('', 'NA') THEN NULL ELSE replace(replace(work_mode, '‘', ''''), '’', '''') END AS wm,
    CASE WHEN trim(country) IN ('', 'NA') THEN NULL ELSE replace(replace(country, '‘', ''''), '’', '''') END AS ctry,
    CASE WHEN trim(org_size) IN ('', 'NA') THEN NULL ELSE replace(replace(org_size, '‘', ''''), '’', '''') END AS os,
    CASE WHEN trim(dev_type) IN ('', 'NA') THEN NULL ELSE replace(replace(dev_type, '‘', ''''), '’', '''') END AS dev,
    CASE WHEN trim(years_code) IN ('', 'NA') THEN NULL ELSE years_code END AS yc,
    CASE WHEN trim(comp_usd) IN ('', 'NA') THEN NULL ELSE replace(replace(comp_usd, '‘', ''''), '’', '''') END AS pay,
    CASE WHEN trim(job_sat) IN ('', 'NA') THEN NULL ELSE replace(replace(job_sat, '‘', ''''), '’', '''') END AS sat
  FROM raw
), c AS (
  SELECT wave, TRY_CAST(response_id AS BIGINT) AS response_id,
    coalesce(list_bool_or(list_transform(string_split(emp, ';'),
      lambda x: ltrim(x) = 'Employed' OR starts_with(ltrim(x), 'Employed,'))), false) AS employed,
    coalesce(list_bool_or(list_transform(string_split(emp, ';'),
      lambda x: ltrim(x) = 'Independent contractor or self-employed')), false) AS self_employed,
    wm, trim(ctry) AS country, os, trim(split_part(dev, ';', 1)) AS main_role,
    CASE WHEN yc = 'Less than 1 year' THEN 0
         WHEN yc = 'More than 50 years' THEN 50
         WHEN regexp_matches(yc, '^\s*[+-]?\d+\s*$') THEN
           CASE WHEN TRY_CAST(regexp_replace(yc, '\s', '', 'g') AS DECIMAL(38,0)) > 50 THEN 50
                WHEN TRY_CAST(regexp_replace(yc, '\s', '', 'g') AS DECIMAL(38,0)) >= 0
                  THEN CAST(TRY_CAST(regexp_replace(yc, '\s', '', 'g') AS DECIMAL(38,0)) AS INTEGER) END
    END AS years_coding,
    CASE WHEN regexp_matches(pay, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(pay) AS DOUBLE) END AS pay_usd,
    CASE WHEN regexp_matches(sat, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(sat) AS DOUBLE) END AS sat_num
  FROM t
)
SELECT c.wave, c.response_id, c.employed, c.self_employed, (c.employed OR c.self_employed) AS working,
  r.canonical_label AS work_mode, r.comparable, c.country,
  coalesce(c.country = 'Veridia', false) AS is_focus,
  s.band AS org_size_band, CAST(s.band_rank AS INTEGER) AS org_size_rank, c.main_role,
  CAST(c.years_coding AS INTEGER) AS years_coding,
  CASE WHEN c.years_coding <= 2 THEN '0–2' WHEN c.years_coding <= 5 THEN '3–5'
       WHEN c.years_coding <= 10 THEN '6–10' WHEN c.years_coding <= 20 THEN '11–20'
       WHEN c.years_coding IS NOT NULL THEN '21+' END AS experience_band,
  c.pay_usd,
  coalesce(NOT (c.pay_usd BETWEEN 1000 AND 1000000), false) AS pay_outlier,
  CASE WHEN c.sat_num BETWEEN 0 AND 10 THEN c.sat_num END AS job_satisfaction
FROM c
LEFT JOIN rules r ON r.wave = c.wave AND r.source_label IS NOT DISTINCT FROM c.wm
LEFT JOIN org_size_labels s ON s.source_label = c.os
