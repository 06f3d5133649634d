-- scam_address_normalisation_audit: reference result for DuckDB over the tables registered as views.
WITH l AS (SELECT DISTINCT unnest(addresses) AS address FROM scam_reports),
o AS (SELECT address, lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) AS normalised FROM l)
SELECT address, normalised,
       (SELECT count(*) FROM txs WHERE to_address = o.address) AS exact_rows,
       (SELECT count(*) FROM txs WHERE to_address = o.normalised) AS normalised_rows
FROM o WHERE address <> normalised ORDER BY 1
