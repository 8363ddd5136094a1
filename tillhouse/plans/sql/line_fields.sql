-- Every landing line with its unquoted fields, or with null if it is blank or malformed.
SELECT *,
       CASE WHEN raw_line <> '' AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
                  FOR f IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')]
       END AS fields
FROM landing_lines
