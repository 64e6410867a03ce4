-- Audit lines of the 30 days before the job's clock (2026-03-31T00:00:00Z), malformed lines dropped.
SELECT line_no, line FROM audit_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.timestamp') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(line, '$.timestamp'),
                        '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})')
  AND TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
