-- block_gas_utilisation_monthly: reference result for DuckDB over the tables registered as views.
WITH blk AS (
  SELECT DISTINCT ON (hash) * FROM blocks WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}')),
b AS (SELECT CASE WHEN regexp_full_match(trim(gas_used), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas_used) AS BIGINT) END AS gu, CASE WHEN regexp_full_match(trim(gas_limit), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas_limit) AS BIGINT) END AS gl, CASE WHEN regexp_full_match(trim(timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(timestamp) AS BIGINT) END AS ts FROM blk)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month, count(*) AS blocks, avg(CAST(gu AS DOUBLE) / gl) AS avg_utilisation,
       count(*) FILTER (WHERE CAST(gu AS DOUBLE) / gl >= 0.95) AS full_blocks
FROM b WHERE gu IS NOT NULL AND gl > 0 AND ts IS NOT NULL GROUP BY 1 ORDER BY 1
