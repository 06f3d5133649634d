-- export_line_quarantine: reference result for DuckDB over the tables registered as views.
WITH l AS (
  SELECT file, line_no, line, split_part(file, '/', 1) AS kind,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS clean FROM export_lines),
k AS (SELECT *, string_split(clean, ',') AS f,
             CASE kind WHEN 'transactions' THEN 15 WHEN 'blocks' THEN 19 WHEN 'contracts' THEN 6 END AS expected FROM l),
r AS (SELECT file, line_no, line,
             CASE WHEN expected IS NULL THEN 'unknown_kind'
                  WHEN clean = '' THEN 'blank'
                  WHEN len(f) <> expected THEN 'field_count'
                  WHEN kind = 'blocks' AND f[2] = 'hash' THEN 'header'
                  WHEN kind = 'contracts' AND f[1] = 'address' THEN 'header' END AS reason FROM k)
SELECT * FROM r WHERE reason IS NOT NULL ORDER BY 1, 2
