-- miner_fee_totals: reference result for DuckDB over the tables registered as views.
WITH blk AS (
  SELECT DISTINCT ON (hash) * FROM blocks WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}')), tx AS (
  SELECT hash, block_hash, from_address, to_address, input, transaction_index,
         CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
         CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS gas,
         CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
         CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs),
fees AS (SELECT block_hash, sum(CAST(gas AS DECIMAL(38,0)) * gas_price) AS fee FROM tx
         WHERE gas IS NOT NULL AND gas_price IS NOT NULL GROUP BY 1)
SELECT miner, count(*) AS blocks, CAST(coalesce(sum(fee), 0) AS DECIMAL(38,0)) AS fee_total
FROM blk LEFT JOIN fees ON fees.block_hash = blk.hash GROUP BY 1 ORDER BY 1
