"""Reference SQL (DuckDB dialect) for the sample-line rules, used to test the parser.

``KEPT_SAMPLES_SQL`` states the validity rule and the first-line-per-name
rule directly over the raw ``sample_lines`` table; other reference queries
build on it as a common table expression.
"""

# Cleaned lines with their validity and the label token.
CLASSIFIED_LINES_SQL = r"""
SELECT file, line_no, line, clean,
       split_part(clean, ' ', 1) AS name,
       TRY_CAST(split_part(clean, ' ', 2) AS DOUBLE) AS label,
       regexp_full_match(clean, '[^ \t]+ [+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)( 0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]))+')
         AS shape_ok
FROM (
  SELECT file, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), ' +$', '') AS clean
  FROM sample_lines
)
"""

VALID_LINES_SQL = f"""
SELECT file, line_no, name, clean, label
FROM ({CLASSIFIED_LINES_SQL})
WHERE shape_ok AND label = floor(label) AND label BETWEEN 0 AND 9
"""

# One row per name: the valid line with the smallest (file, line_no), parsed.
KEPT_SAMPLES_SQL = f"""
SELECT name, label,
       list_transform(string_split(clean, ' ')[3:], lambda x: CAST(x AS DOUBLE)) AS features,
       file, line_no
FROM ({VALID_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY name ORDER BY file, line_no) = 1
"""
