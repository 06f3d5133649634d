-- top_gas_transactions: reference result for DuckDB over the tables registered as views.
WITH d AS (SELECT DISTINCT * FROM txs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS g, CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts, CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn FROM d)
SELECT hash, block_hash, from_address, to_address, g AS gas, CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
       to_timestamp(ts) AS block_time
FROM t WHERE g IS NOT NULL AND ts IS NOT NULL AND bn IS NOT NULL
ORDER BY g DESC, hash, block_hash, transaction_index LIMIT 10
