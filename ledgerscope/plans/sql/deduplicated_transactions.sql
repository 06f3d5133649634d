-- deduplicated_transactions: reference result for DuckDB over the tables registered as views.
SELECT hash, nonce, block_hash, block_number, transaction_index, from_address, to_address, value, gas,
       gas_price, input, block_timestamp, max_fee_per_gas, max_priority_fee_per_gas, transaction_type
FROM (SELECT *, row_number() OVER (PARTITION BY hash ORDER BY (CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END) IS NULL,
                                   CASE WHEN regexp_full_match(trim(block_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(block_number) AS BIGINT) END DESC, block_hash NULLS LAST, transaction_index NULLS LAST,
                                   block_number NULLS LAST, nonce NULLS LAST, from_address NULLS LAST, to_address NULLS LAST,
                                   value NULLS LAST, gas NULLS LAST, gas_price NULLS LAST, block_timestamp NULLS LAST,
                                   max_fee_per_gas NULLS LAST, max_priority_fee_per_gas NULLS LAST,
                                   transaction_type NULLS LAST, input NULLS LAST) AS rn
      FROM txs WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}'))
WHERE rn = 1 ORDER BY hash
