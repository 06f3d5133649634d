-- bytecode_clone_groups: reference result for DuckDB over the tables registered as views.
SELECT bytecode, count(DISTINCT address) AS contracts, min(address) AS first_address
FROM contracts WHERE regexp_full_match(address, '0x[0-9a-fA-F]{40}') AND length(bytecode) > 2
GROUP BY 1 HAVING count(DISTINCT address) >= 2 ORDER BY 3, 1
