-- monthly_gas_used_and_given: reference result for DuckDB over the tables registered as views.
WITH b AS (
  SELECT hash, any_value(CASE WHEN regexp_full_match(trim(gas_used), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas_used) AS BIGINT) END) AS used, any_value(CASE WHEN regexp_full_match(trim(transaction_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(transaction_count) AS BIGINT) END) AS n, any_value(CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+') AND TRY_CAST(trim("timestamp") AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim("timestamp") AS BIGINT) END) AS ts
  FROM blocks GROUP BY hash),
counted AS (SELECT *, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month FROM b WHERE used IS NOT NULL AND n > 0 AND ts IS NOT NULL),
given AS (
  SELECT month, CAST(sum(gas) AS DOUBLE) / count(gas) AS mean
  FROM counted JOIN (SELECT block_hash, CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS gas FROM txs) ON hash = block_hash GROUP BY 1)
SELECT month, count(*) AS blocks, CAST(sum(used) AS DOUBLE) / sum(n) AS avg_gas_used, any_value(given.mean) AS avg_gas_given
FROM counted LEFT JOIN given USING (month) GROUP BY 1 ORDER BY 1
