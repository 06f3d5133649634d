-- monthly_value_flow_by_role: reference result for DuckDB over the tables registered as views.
WITH tx AS (SELECT from_address, to_address, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value, CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs WHERE CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END IS NOT NULL),
scams AS (SELECT DISTINCT unnest(addresses) AS a FROM scam_reports),
code AS (SELECT DISTINCT address AS a FROM contracts),
miners AS (SELECT DISTINCT miner AS a FROM blocks)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
       CASE WHEN s1.a IS NOT NULL THEN 'scam' WHEN c1.a IS NOT NULL THEN 'contract' WHEN m1.a IS NOT NULL THEN 'miner' ELSE 'account' END AS sender_role,
       CASE WHEN coalesce(to_address, '') = '' THEN 'creation' WHEN s2.a IS NOT NULL THEN 'scam' WHEN c2.a IS NOT NULL THEN 'contract'
            WHEN m2.a IS NOT NULL THEN 'miner' ELSE 'account' END AS recipient_role,
       count(*) AS tx_count, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM tx LEFT JOIN scams s1 ON from_address = s1.a LEFT JOIN code c1 ON from_address = c1.a LEFT JOIN miners m1 ON from_address = m1.a
LEFT JOIN scams s2 ON to_address = s2.a LEFT JOIN code c2 ON to_address = c2.a LEFT JOIN miners m2 ON to_address = m2.a
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
