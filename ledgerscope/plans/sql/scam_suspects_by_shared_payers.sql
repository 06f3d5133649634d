-- scam_suspects_by_shared_payers: reference result for DuckDB over the tables registered as views.
WITH tx AS (SELECT from_address, to_address, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value, CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs WHERE CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END IS NOT NULL),
links AS (
  SELECT DISTINCT lower(trim(from_address)) AS payer, lower(trim(to_address)) AS address FROM tx
  WHERE lower(trim(from_address)) <> lower(trim(to_address)) AND trim(from_address) <> '' AND trim(to_address) <> ''),
reported AS (SELECT DISTINCT lower(trim(a)) AS address FROM (SELECT unnest(addresses) AS a FROM scam_reports) WHERE trim(a) <> ''),
shares AS (
  SELECT payer, count(r.address) / CAST(count(*) AS DOUBLE) AS share FROM links l LEFT JOIN reported r ON l.address = r.address GROUP BY 1)
SELECT address, count(*) AS payers, count(*) FILTER (share > 0) AS scam_payers, avg(share) AS risk
FROM links JOIN shares USING (payer) WHERE address NOT IN (SELECT address FROM reported)
GROUP BY 1 HAVING count(*) FILTER (share > 0) > 0
