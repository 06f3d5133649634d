-- transaction_validity_profile: reference result for DuckDB over the tables registered as views.
WITH tx AS (
  SELECT hash, block_hash, from_address, to_address, input, transaction_index,
         CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
         CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS gas,
         CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
         CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs)
SELECT rule, valid_rows, total - valid_rows AS invalid_rows FROM (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE ts IS NOT NULL) AS monthly_count,
    count(*) FILTER (WHERE ts IS NOT NULL AND value IS NOT NULL) AS monthly_value,
    count(*) FILTER (WHERE bn IS NOT NULL AND value IS NOT NULL) AS contract_value,
    count(*) FILTER (WHERE bn IS NOT NULL AND gas_price IS NOT NULL AND ts IS NOT NULL) AS gas_price,
    count(*) FILTER (WHERE bn IS NOT NULL AND gas_price IS NOT NULL AND ts IS NOT NULL AND gas IS NOT NULL) AS contract_gas,
    count(*) FILTER (WHERE bn IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL) AS scam_value,
    count(*) FILTER (WHERE bn IS NOT NULL AND value IS NOT NULL) AS self_transfer
  FROM tx)
UNPIVOT (valid_rows FOR rule IN (monthly_count, monthly_value, contract_value, gas_price, contract_gas, scam_value, self_transfer))
ORDER BY rule
