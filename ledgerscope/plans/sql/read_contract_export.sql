-- read_contract_export: reference result for DuckDB over the tables registered as views.
WITH l AS (
  SELECT file, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS f
  FROM export_lines WHERE starts_with(file, 'contracts/'))
SELECT file, line_no, nullif(f[1], '') AS address, nullif(f[4], '') AS is_erc20, CASE WHEN regexp_full_match(trim(nullif(f[6], '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(nullif(f[6], '')) AS BIGINT) END AS block_number
FROM l WHERE len(f) = 6 AND f[1] <> 'address' ORDER BY 1, 2
