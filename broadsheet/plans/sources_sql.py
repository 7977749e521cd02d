"""DuckDB statements of what the source-reading jobs return."""

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

READ_RAW_LINES = """
WITH p AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM tsv_lines
),
q AS (
  SELECT *, len(f) = 6 AND regexp_full_match(f[1], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL AS ok FROM p
)
SELECT file_name, line_no, NOT ok AS malformed,
       CASE WHEN ok THEN try_cast(f[1] AS BIGINT) END AS id,
       CASE WHEN ok THEN nullif(f[2], '') END AS url,
       CASE WHEN ok THEN nullif(f[3], '') END AS publisher,
       CASE WHEN ok THEN nullif(f[4], '') END AS "time",
       CASE WHEN ok THEN nullif(f[5], '') END AS title,
       CASE WHEN ok THEN nullif(f[6], '') END AS content
FROM q"""

READ_INSTANCES = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM tsv_lines)
SELECT file_name, line_no,
       regexp_extract(line, '(?s)^(\\S*)[\\s,]*(\\S*)[\\s,]*(.*)$', 1) AS name,
       regexp_extract(line, '(?s)^(\\S*)[\\s,]*(\\S*)[\\s,]*(.*)$', 2) AS label,
       regexp_extract(line, '(?s)^(\\S*)[\\s,]*(\\S*)[\\s,]*(.*)$', 3) AS text
FROM l"""

FILE_INVENTORY = """
WITH f AS (
  SELECT file_name, count(*)::BIGINT AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
  FROM tsv_lines GROUP BY file_name
),
r AS (
  SELECT regexp_replace(file_name, '\\.[^.]*$', '') AS name, lines, bytes FROM f
  UNION ALL SELECT 'TOTAL', sum(lines)::BIGINT, sum(bytes)::BIGINT FROM f
)
SELECT name, lines, bytes, bytes / 1024.0 AS kib, bytes / 1048576.0 AS mib FROM r"""

READ_TEXT_DOCUMENTS = f"""
SELECT path, array_to_string(list_transform(
         string_split_regex(regexp_replace(text, '\\r?\\n$', ''), '\\r?\\n'),
         lambda l: {_TRIM.format('l')}), ' ') AS text
FROM query_texts"""

READ_WORD_LISTS = f"""
WITH t AS (
  SELECT list, line_no, {_TRIM.format('line')} AS text FROM word_lists
),
b AS (SELECT * FROM t WHERE text <> '' AND NOT (list IN ('bigrams_1', 'bigrams_2') AND line_no <= 12)),
f AS (SELECT *, string_split(text, chr(9)) AS tabs, string_split(text, ' ') AS spaced FROM b)
SELECT list, line_no, lower(w) AS term, NULL::VARCHAR AS value, NULL::VARCHAR AS value2,
       NULL::DOUBLE AS number, NULL::DOUBLE AS number2
FROM (SELECT list, line_no, unnest(regexp_split_to_array(text, '\\s+')) AS w FROM f WHERE list = 'stopwords')
UNION ALL
SELECT list, line_no,
       regexp_replace(lower({_TRIM.format("CASE WHEN strpos(text, chr(9)) > 0 THEN split_part(text, chr(9), 1) ELSE text END")}), '\\s+', ' ', 'g'),
       CASE WHEN strpos(text, chr(9)) > 0 THEN substring(text, strpos(text, chr(9)) + 1) END,
       NULL, NULL, NULL
FROM f WHERE list = 'phrases'
UNION ALL
SELECT list, line_no, spaced[1], NULL, NULL, try_cast(spaced[2] AS DOUBLE), NULL FROM f WHERE list = 'dictionary'
UNION ALL
SELECT list, line_no, tabs[3], tabs[4], NULL, try_cast(tabs[2] AS DOUBLE), NULL FROM f WHERE list IN ('bigrams_1', 'bigrams_2')
UNION ALL
SELECT list, line_no, tabs[1], NULL, NULL, try_cast(tabs[2] AS DOUBLE), try_cast(tabs[3] AS DOUBLE) FROM f WHERE list = 'lexicon'
UNION ALL
SELECT list, line_no, tabs[1], tabs[2], tabs[3], NULL, NULL FROM f WHERE list = 'term_forms'
UNION ALL
SELECT list, line_no, NULL, nullif(tabs[2], ''), NULL, try_cast(tabs[1] AS DOUBLE), NULL FROM f WHERE list = 'topic_labels'"""
