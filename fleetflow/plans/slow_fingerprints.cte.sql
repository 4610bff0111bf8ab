-- Complete statements with their literal-free shape and its MD5.
{{slow_records}},
fp_strings AS (
    SELECT *, regexp_replace(sql_text,
        '(?s)('')(?:[^''\\]|\\.|'''')*''|(")(?:[^"\\]|\\.|"")*"|/\*.*?\*/|-- [^\n]*|#[^\n]*',
        '\1\2', 'g') AS s1
    FROM slow_statements WHERE complete
),
fp_numbers AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(s1, '[''"]', '?', 'g'),
                  '(^|[^\w$])\d+(?:\.\d+)?($|[^\w$])', '\1?\2', 'g'),
                  '(^|[^\w$])\d+(?:\.\d+)?($|[^\w$])', '\1?\2', 'g') AS s2
    FROM fp_strings
),
slow_fingerprints AS (
    SELECT * EXCLUDE (s1, s2),
           lower(regexp_replace(trim(regexp_replace(
               regexp_replace(s2, '(?i)\bin\s*\(\s*\?(?:\s*,\s*\?)*\s*\)', 'in (?+)', 'g'),
               '\s+', ' ', 'g')), ';$', '')) AS fingerprint
    FROM fp_numbers
),
slow_fp AS (
    SELECT *, md5(fingerprint) AS fp_hash FROM slow_fingerprints
)
