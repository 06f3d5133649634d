-- contracts_without_calls: reference result for DuckDB over the tables registered as views.
SELECT address, min(CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END) AS created_block
FROM contracts WHERE regexp_full_match(address, '0x[0-9a-fA-F]{40}')
  AND address NOT IN (SELECT to_address FROM txs WHERE to_address IS NOT NULL)
GROUP BY 1 ORDER BY 1
