-- duplicate_transaction_report: reference result for DuckDB over the tables registered as views.
SELECT hash, count(*) AS rows,
       count(DISTINCT (nonce, block_hash, block_number, transaction_index, from_address, to_address, value, gas,
                       gas_price, input, block_timestamp, max_fee_per_gas, max_priority_fee_per_gas, transaction_type)) AS versions,
       count(DISTINCT block_hash) AS blocks
FROM txs WHERE regexp_full_match(hash, '0x[0-9a-fA-F]{64}') GROUP BY 1 HAVING count(*) > 1 ORDER BY 1
