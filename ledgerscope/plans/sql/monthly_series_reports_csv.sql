-- monthly_series_reports_csv: reference result for DuckDB over the tables registered as views.
WITH tx AS (
  SELECT hash, block_hash, from_address, to_address, input, transaction_index,
         CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
         CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS gas,
         CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
         CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs)
SELECT * FROM (
  SELECT 'Number of transactions' AS report, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month, CAST(count(*) AS DOUBLE) AS value
  FROM tx WHERE ts IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'Average value of transactions', CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE), CAST(sum(value) AS DOUBLE) / count(*)
  FROM tx WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'Average gas price', CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE), CAST(sum(gas_price) AS DOUBLE) / count(*)
  FROM tx WHERE bn IS NOT NULL AND gas_price IS NOT NULL AND ts IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'Gas usage', CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE), CAST(sum(gas) AS DOUBLE) / count(*)
  FROM tx JOIN contracts c ON tx.to_address = c.address WHERE bn IS NOT NULL AND gas_price IS NOT NULL AND ts IS NOT NULL AND gas IS NOT NULL GROUP BY 2)
ORDER BY 1, 2
