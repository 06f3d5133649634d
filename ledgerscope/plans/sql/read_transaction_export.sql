-- read_transaction_export: reference result for DuckDB over the tables registered as views.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS f
  FROM export_lines WHERE starts_with(file, 'transactions/'))
SELECT file, line_no, nullif(f[1], '') AS hash, CASE WHEN regexp_full_match(trim(nullif(f[4], '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(nullif(f[4], '')) AS BIGINT) END AS block_number,
       nullif(f[6], '') AS from_address, nullif(f[7], '') AS to_address, CASE WHEN regexp_full_match(trim(nullif(f[8], '')), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(nullif(f[8], '')) AS DECIMAL(38,0)) END AS value,
       CASE WHEN regexp_full_match(trim(nullif(f[9], '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(nullif(f[9], '')) AS BIGINT) END AS gas, CASE WHEN regexp_full_match(trim(nullif(f[10], '')), '[+-]?[0-9]{1,38}') THEN TRY_CAST(trim(nullif(f[10], '')) AS DECIMAL(38,0)) END AS gas_price, CASE WHEN regexp_full_match(trim(nullif(f[12], '')), '[+-]?[0-9]+') AND TRY_CAST(trim(nullif(f[12], '')) AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(trim(nullif(f[12], '')) AS BIGINT) END AS block_timestamp
FROM l WHERE len(f) = 15 ORDER BY 1, 2
