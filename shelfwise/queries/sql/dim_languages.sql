SELECT code,
       CASE WHEN kept.is_new IS NULL THEN coalesce(known.name, upper(code)) ELSE kept.detail END AS name,
       coalesce(kept.is_new, true) AS is_new,
       coalesce(used.n_records, 0) AS n_records
FROM (SELECT name AS code, detail, false AS is_new FROM catalog_names WHERE kind = 'language') AS kept
FULL JOIN (SELECT code, count(*) AS n_records FROM keyed_records WHERE code IS NOT NULL GROUP BY code) AS used USING (code)
LEFT JOIN language_names AS known USING (code)
