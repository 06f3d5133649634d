-- address_net_flow_top: reference result for DuckDB over the tables registered as views.
WITH tx AS (
  SELECT hash, block_hash, from_address, to_address, input, transaction_index,
         CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END AS bn,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(value) AS DECIMAL(38,0)) END AS value,
         CASE WHEN regexp_full_match(trim(gas), '[+-]?[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END AS gas,
         CASE WHEN regexp_full_match(trim(gas_price), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(gas_price) AS DECIMAL(38,0)) END AS gas_price,
         CASE WHEN regexp_full_match(trim(block_timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(block_timestamp) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(block_timestamp) AS BIGINT) END AS ts
  FROM txs),
v AS (SELECT * FROM tx WHERE bn IS NOT NULL AND value IS NOT NULL),
f AS (SELECT to_address AS address, value AS received, CAST(0 AS DECIMAL(38,0)) AS sent FROM v WHERE to_address IS NOT NULL
      UNION ALL
      SELECT from_address, CAST(0 AS DECIMAL(38,0)), value FROM v WHERE from_address IS NOT NULL),
a AS (SELECT address, CAST(sum(received) AS DECIMAL(38,0)) AS received, CAST(sum(sent) AS DECIMAL(38,0)) AS sent
      FROM f GROUP BY 1)
SELECT address, received, sent, CAST(received - sent AS DECIMAL(38,0)) AS net FROM a ORDER BY 4 DESC, 1 LIMIT 10
