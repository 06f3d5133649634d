-- scam_analysis_report: reference result for DuckDB over the tables registered as views.
WITH tx AS (
  SELECT hash, block_hash, from_address, to_address, input, transaction_index,
         CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
         CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS gas,
         CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
         CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs), flat AS (
  SELECT id, CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
         unnest(addresses) AS address
  FROM scam_reports),
pairs AS (SELECT tx.*, f.id, f.category FROM tx JOIN flat f ON tx.to_address = f.address WHERE bn IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL)
SELECT * FROM (
  SELECT * FROM (
    SELECT 'top_lucrative_scams' AS result, id AS scam_id, CAST(NULL AS DATE) AS month, category,
           CAST(sum(value) AS DECIMAL(38,0)) AS total_value
    FROM pairs GROUP BY 2, 4 ORDER BY 5 DESC, 2, 4 LIMIT 10)
  UNION ALL
  SELECT 'ethertimeseries', CAST(NULL AS BIGINT), CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE), category, CAST(sum(value) AS DECIMAL(38,0))
  FROM pairs GROUP BY 3, 4)
ORDER BY result, total_value DESC, scam_id, month, category
