-- flatten_scam_registry: reference result for DuckDB over the tables registered as views.
SELECT id, name, url, coin,
       CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
       coalesce(subcategory, '') AS subcategory, unnest(addresses) AS address,
       coalesce(reporter, '') AS reporter, status
FROM scam_reports
