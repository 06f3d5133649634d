-- scam_registry_summary: reference result for DuckDB over the tables registered as views.
WITH r AS (
  SELECT CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category, status, addresses FROM scam_reports),
e AS (SELECT category, status, unnest(addresses) AS address FROM r),
c AS (SELECT category, status, count(*) AS reports, CAST(sum(len(addresses)) AS BIGINT) AS listed,
             count(*) FILTER (WHERE len(addresses) = 0) AS empty_reports FROM r GROUP BY 1, 2),
d AS (SELECT category, status, count(DISTINCT address) AS distinct_addresses FROM e GROUP BY 1, 2)
SELECT c.category, c.status, c.reports, c.listed, coalesce(d.distinct_addresses, 0) AS distinct_addresses, c.empty_reports
FROM c LEFT JOIN d ON c.category = d.category AND c.status = d.status ORDER BY 1, 2
