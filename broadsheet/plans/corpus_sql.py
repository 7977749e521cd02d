"""DuckDB statements of what the corpus jobs return, over views of the archive tables.

Each constant is one self-contained statement; the shared steps (the region
dimension, the deduplicated rows and the clean corpus) are common table
expressions written once below.
"""

# Cell text of the directory table: tags removed, five entities decoded, trimmed.
_CELL = (
    "regexp_replace(replace(replace(replace(replace(replace("
    "regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), "
    "'&amp;', '&'), '^\\s+|\\s+$', '', 'g')"
)

REGIONS_CTE = f"""
regions AS (
  SELECT CASE pub WHEN 'Bay of Tarn Times' THEN 'Bay Of Tarn Times'
                  WHEN 'Free Lance Weekly' THEN 'Ashvale Free Lance' ELSE pub END AS publisher,
         region, start_year AS "start", end_year AS "end"
  FROM (
    SELECT cells[1] AS pub, cells[2] AS region, cells[3] AS start_year, cells[4] AS end_year
    FROM (
      SELECT list_filter(list_transform(regexp_extract_all(tr, '(?is)<td\\b[^>]*>(.*?)</td>', 1), lambda c: {_CELL}),
                         lambda c: c <> '') AS cells
      FROM (
        SELECT unnest(regexp_extract_all(
                 regexp_extract(html, '(?is)<table\\b[^>]*\\bclass\\s*=\\s*["'']table\\sdatatable["''][^>]*>(.*?)</table>', 1),
                 '(?is)<tr\\b[^>]*>(.*?)</tr>', 1)) AS tr
        FROM directory_pages WHERE url LIKE '%newspapers/all#region'
      )
    )
    WHERE len(cells) = 4
  )
)"""

DEDUP_CTE = """
ranked_rows AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY length(content) DESC, content, url NULLS LAST, "time" NULLS LAST,
                             title NULLS LAST, publisher NULLS LAST) AS rn
  FROM articles_raw WHERE content IS NOT NULL
),
dedup AS (SELECT id, url, publisher, "time", title, content FROM ranked_rows WHERE rn = 1)"""

CLEAN_CTE = f"""{REGIONS_CTE},
{DEDUP_CTE},
clean_corpus AS (
  SELECT d.id, d.publisher, coalesce(r.region, 'unknown') AS region,
         try_cast(nullif(regexp_extract(d."time", '(?s)^(\\d{{4}}-\\d{{2}}-\\d{{2}})(?:T.*)?$', 1), '') AS DATE) AS date,
         contains(d.title, 'dvertisement') AS ads,
         CASE WHEN d.title IS NULL THEN NULL
              WHEN regexp_extract(d.title, '(?s)^(.*)\\s\\(.*\\)', 1) = '' THEN 'Untitled Illustration'
              ELSE regexp_extract(d.title, '(?s)^(.*)\\s\\(.*\\)', 1) END AS title,
         d.content
  FROM dedup d LEFT JOIN regions r ON d.publisher = r.publisher
  WHERE length(d.content) >= 160
)"""

ISSUES_CTE = """
issues AS (
  SELECT publisher, date, any_value(region) AS region, count(*)::BIGINT AS articles
  FROM clean_corpus WHERE date IS NOT NULL GROUP BY publisher, date
)"""

PUBLISHER_REGIONS = f"WITH {REGIONS_CTE} SELECT publisher, region, \"start\", \"end\" FROM regions"

CLEAN_CORPUS = f"WITH {CLEAN_CTE} SELECT * FROM clean_corpus"

READ_CLEAN_TABLE = CLEAN_CORPUS

CLEANING_REPORT = f"""
WITH per_id AS (
  SELECT id, count(*) AS n_rows, count(content) AS n_content, max(length(content)) AS best_len
  FROM articles_raw GROUP BY id
),
t AS (
  SELECT sum(n_rows)::BIGINT AS raw,
         (sum(n_rows) - sum(n_content))::BIGINT AS null_content,
         (sum(n_content) - count(best_len))::BIGINT AS duplicate_id,
         count(*) FILTER (WHERE best_len < 160)::BIGINT AS short_content,
         count(*) FILTER (WHERE best_len >= 160)::BIGINT AS kept
  FROM per_id
),
s AS (
  SELECT 'raw' AS step, raw AS rows, raw AS total FROM t UNION ALL
  SELECT 'null_content', null_content, raw FROM t UNION ALL
  SELECT 'duplicate_id', duplicate_id, raw FROM t UNION ALL
  SELECT 'short_content', short_content, raw FROM t UNION ALL
  SELECT 'kept', kept, raw FROM t
)
SELECT step, rows, round(100.0 * rows / total, 2) AS percent FROM s"""

NULL_PROFILE = f"""
WITH {CLEAN_CTE},
raw_p AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE id IS NULL) AS id_n,
    count(*) FILTER (WHERE url IS NULL) AS url_n, count(*) FILTER (WHERE url = '') AS url_e,
    count(*) FILTER (WHERE publisher IS NULL) AS pub_n, count(*) FILTER (WHERE publisher = '') AS pub_e,
    count(*) FILTER (WHERE "time" IS NULL) AS time_n, count(*) FILTER (WHERE "time" = '') AS time_e,
    count(*) FILTER (WHERE title IS NULL) AS title_n, count(*) FILTER (WHERE title = '') AS title_e,
    count(*) FILTER (WHERE content IS NULL) AS content_n, count(*) FILTER (WHERE content = '') AS content_e
  FROM articles_raw
),
clean_p AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE id IS NULL) AS id_n,
    count(*) FILTER (WHERE publisher IS NULL) AS pub_n, count(*) FILTER (WHERE publisher = '') AS pub_e,
    count(*) FILTER (WHERE region IS NULL) AS region_n, count(*) FILTER (WHERE region = '') AS region_e,
    count(*) FILTER (WHERE date IS NULL) AS date_n,
    count(*) FILTER (WHERE ads IS NULL) AS ads_n,
    count(*) FILTER (WHERE title IS NULL) AS title_n, count(*) FILTER (WHERE title = '') AS title_e,
    count(*) FILTER (WHERE content IS NULL) AS content_n, count(*) FILTER (WHERE content = '') AS content_e
  FROM clean_corpus
)
SELECT 'raw' AS "table", 'id' AS "column", id_n::BIGINT AS nulls, 0::BIGINT AS empties, n::BIGINT AS rows FROM raw_p
UNION ALL SELECT 'raw', 'url', url_n, url_e, n FROM raw_p
UNION ALL SELECT 'raw', 'publisher', pub_n, pub_e, n FROM raw_p
UNION ALL SELECT 'raw', 'time', time_n, time_e, n FROM raw_p
UNION ALL SELECT 'raw', 'title', title_n, title_e, n FROM raw_p
UNION ALL SELECT 'raw', 'content', content_n, content_e, n FROM raw_p
UNION ALL SELECT 'clean', 'id', id_n, 0, n FROM clean_p
UNION ALL SELECT 'clean', 'publisher', pub_n, pub_e, n FROM clean_p
UNION ALL SELECT 'clean', 'region', region_n, region_e, n FROM clean_p
UNION ALL SELECT 'clean', 'date', date_n, 0, n FROM clean_p
UNION ALL SELECT 'clean', 'ads', ads_n, 0, n FROM clean_p
UNION ALL SELECT 'clean', 'title', title_n, title_e, n FROM clean_p
UNION ALL SELECT 'clean', 'content', content_n, content_e, n FROM clean_p"""

DUPLICATE_KEYS = """
SELECT id, count(*)::BIGINT AS copies, count(DISTINCT content)::BIGINT AS distinct_contents
FROM articles_raw WHERE content IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

DUPLICATE_SIMILARITY = """
WITH rows_ AS (
  SELECT id, content, row_number() OVER (PARTITION BY id ORDER BY length(content) DESC, content) AS n
  FROM articles_raw WHERE content IS NOT NULL
),
multi AS (SELECT * FROM rows_ WHERE id IN (SELECT id FROM rows_ GROUP BY id HAVING count(*) >= 2)),
grams AS (
  SELECT id, n, length(content) AS len,
         CASE WHEN length(content) >= 3
              THEN list_distinct(list_transform(range(0, length(content) - 2), lambda i: substring(content, i + 1, 3)))
              ELSE []::VARCHAR[] END AS g
  FROM multi
)
SELECT a.id, a.n::INTEGER AS a, b.n::INTEGER AS b, a.len::INTEGER AS len_a, b.len::INTEGER AS len_b,
       CASE WHEN len(a.g) + len(b.g) = 0 THEN 1.0
            ELSE 2.0 * len(list_intersect(a.g, b.g)) / (len(a.g) + len(b.g)) END AS dice
FROM grams a JOIN grams b ON a.id = b.id AND a.n < b.n"""

PUBLISHER_DOMAIN_CHECK = """
WITH c AS (SELECT publisher, count(*)::BIGINT AS rows FROM articles_raw GROUP BY publisher)
SELECT publisher, rows, (SELECT count(*) FROM c)::BIGINT AS n_distinct,
       (SELECT count(*) FROM c) = 68 AS as_expected
FROM c"""

DATE_RANGE = f"""
WITH {CLEAN_CTE}
SELECT 'all' AS scope, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE date IS NULL)::BIGINT AS undated FROM clean_corpus
UNION ALL
SELECT region, min(date), max(date), count(*) FILTER (WHERE date IS NULL)::BIGINT FROM clean_corpus GROUP BY region"""

LENGTH_STATS = f"""
WITH {DEDUP_CTE},
lens AS (
  SELECT 'deduplicated' AS "set", length(content)::BIGINT AS len FROM dedup
  UNION ALL SELECT 'clean', length(content) FROM dedup WHERE length(content) >= 160
)
SELECT "set", count(*)::BIGINT AS n, min(len) AS min, max(len) AS max, avg(len) AS mean,
       quantile_cont(len, 0.5) AS median, stddev_pop(len) AS std,
       quantile_cont(len, 0.01) AS p01, quantile_cont(len, 0.99) AS p99
FROM lens GROUP BY "set\""""

LENGTH_HISTOGRAM = f"""
WITH {DEDUP_CTE},
lens AS (
  SELECT 'full' AS view, length(content)::BIGINT AS len FROM dedup
  UNION ALL SELECT 'short', length(content) FROM dedup WHERE length(content) <= 1000
),
st AS (
  SELECT view, min(len) AS lo, max(len) AS hi, CASE WHEN view = 'full' THEN 1000 ELSE 100 END AS nb
  FROM lens GROUP BY view
),
binned AS (
  SELECT l.view, CASE WHEN s.hi = s.lo THEN 0
                      ELSE least((l.len - s.lo) * s.nb // (s.hi - s.lo), s.nb - 1) END AS bin
  FROM lens l JOIN st s USING (view)
),
counts AS (SELECT view, bin, count(*) AS c FROM binned GROUP BY view, bin),
grid AS (
  SELECT view, lo, hi, nb, unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE nb END)) AS bin FROM st
)
SELECT g.view, g.bin::INTEGER AS bin,
       CASE WHEN g.hi = g.lo THEN g.lo::DOUBLE ELSE g.lo + g.bin * ((g.hi - g.lo)::DOUBLE / g.nb) END AS lo,
       CASE WHEN g.hi = g.lo THEN g.lo::DOUBLE ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo)::DOUBLE / g.nb) END AS hi,
       coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts c ON g.view = c.view AND g.bin = c.bin"""

ADS_SHARE = f"""
WITH {CLEAN_CTE},
labels AS (SELECT unnest(['true', 'false', 'null']) AS label),
c AS (SELECT CASE WHEN ads IS NULL THEN 'null' WHEN ads THEN 'true' ELSE 'false' END AS label, count(*) AS n
      FROM clean_corpus GROUP BY 1)
SELECT l.label, coalesce(c.n, 0)::BIGINT AS articles,
       round(100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM clean_corpus), 2) AS percent
FROM labels l LEFT JOIN c USING (label)"""

ARTICLES_PER_PERIOD = f"""
WITH {CLEAN_CTE},
dated AS (SELECT date FROM clean_corpus WHERE date IS NOT NULL),
years AS (SELECT year(date) AS y, count(*) AS n FROM dated GROUP BY 1),
cal AS (SELECT unnest(range((SELECT min(y) FROM years), (SELECT max(y) FROM years) + 1)) AS y)
SELECT 'year' AS grain, lpad(cal.y::VARCHAR, 4, '0') AS period, coalesce(years.n, 0)::BIGINT AS count
FROM cal LEFT JOIN years USING (y)
UNION ALL
SELECT 'month', strftime(date, '%Y-%m'), count(*)::BIGINT FROM dated GROUP BY 2
UNION ALL
SELECT 'day', strftime(date, '%Y-%m-%d'), count(*)::BIGINT FROM dated GROUP BY 2"""

ISSUES = f"WITH {CLEAN_CTE}, {ISSUES_CTE} SELECT publisher, date, region, articles FROM issues"

ARTICLES_PER_ISSUE = f"""
WITH {CLEAN_CTE}, {ISSUES_CTE}
SELECT 'all' AS scope, count(*)::BIGINT AS issues, sum(articles)::BIGINT AS articles,
       sum(articles)::DOUBLE / count(*) AS per_issue FROM issues
UNION ALL
SELECT region, count(*)::BIGINT, sum(articles)::BIGINT, sum(articles)::DOUBLE / count(*) FROM issues GROUP BY region"""

ISSUES_BY_GROUP = f"""
WITH {CLEAN_CTE}, {ISSUES_CTE},
g AS (
  SELECT 'publisher' AS "group", publisher AS value, count(*)::BIGINT AS issues FROM issues GROUP BY publisher
  UNION ALL SELECT 'region', region, count(*)::BIGINT FROM issues GROUP BY region
)
SELECT "group", value, issues,
       row_number() OVER (PARTITION BY "group" ORDER BY issues DESC, value)::INTEGER AS rank FROM g"""

_YEAR_GRID = """
per AS (SELECT year(date) AS y, region FROM issues),
scopes AS (SELECT 'all' AS scope UNION SELECT DISTINCT region FROM issues),
cal AS (SELECT unnest(range((SELECT min(y) FROM per), (SELECT max(y) FROM per) + 1)) AS y),
counts AS (
  SELECT 'all' AS scope, y, count(*) AS n FROM per GROUP BY y
  UNION ALL SELECT region, y, count(*) FROM per GROUP BY region, y
),
series AS (
  SELECT s.scope, lpad(c.y::VARCHAR, 4, '0') AS year, coalesce(n.n, 0)::BIGINT AS issues
  FROM scopes s CROSS JOIN cal c LEFT JOIN counts n ON n.scope = s.scope AND n.y = c.y
)"""

ISSUES_PER_YEAR = f"WITH {CLEAN_CTE}, {ISSUES_CTE}, {_YEAR_GRID} SELECT scope, year, issues FROM series"

TOP_REGIONS_ISSUE_SERIES = f"""
WITH {CLEAN_CTE}, {ISSUES_CTE}, {_YEAR_GRID},
top AS (
  SELECT region, row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS region_rank
  FROM issues GROUP BY region
)
SELECT t.region, t.region_rank, s.year, s.issues
FROM top t JOIN series s ON s.scope = t.region WHERE t.region_rank <= 4"""

PREVIEW_ARTICLES = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY id)::INTEGER AS rank, id, publisher, region, date, ads, title,
       substring(content, 1, 200) AS content
FROM clean_corpus ORDER BY id LIMIT 20"""

CORPUS_OVERVIEW = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM articles_raw)::BIGINT AS raw_rows,
       count(*)::BIGINT AS articles,
       count(*) FILTER (WHERE ads)::BIGINT AS ads,
       count(DISTINCT CASE WHEN date IS NOT NULL THEN publisher || chr(0) || date::VARCHAR END)::BIGINT AS issues,
       count(DISTINCT publisher)::BIGINT AS publishers,
       count(DISTINCT region)::BIGINT AS regions,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT year(date))::BIGINT AS years,
       count(DISTINCT strftime(date, '%Y-%m'))::BIGINT AS months,
       count(date)::DOUBLE / nullif(count(DISTINCT CASE WHEN date IS NOT NULL THEN publisher || chr(0) || date::VARCHAR END), 0)
         AS per_issue
FROM clean_corpus"""

SAMPLE_CTE = """
sample AS (
  SELECT * FROM clean_corpus
  WHERE ('0x' || substring(md5(id::VARCHAR || ':1'), 1, 8))::UBIGINT / 4294967296.0 < 0.2
)"""

SAMPLE_CORPUS = f"WITH {CLEAN_CTE}, {SAMPLE_CTE} SELECT * FROM sample"

BUILD_TRAINING_SET = f"""
WITH {CLEAN_CTE}, {SAMPLE_CTE}
SELECT id, regexp_replace(title, '[\\t\\r\\n]', ' ', 'g') AS title,
       regexp_replace(content, '[\\t\\r\\n]', ' ', 'g') AS content
FROM sample"""

SAMPLE_BALANCE = f"""
WITH {CLEAN_CTE}, {SAMPLE_CTE},
flagged AS (SELECT *, id IN (SELECT id FROM sample) AS drawn FROM clean_corpus),
listed AS (
  SELECT 'year' AS dimension, coalesce(strftime(date, '%Y'), 'null') AS value, drawn FROM flagged
  UNION ALL SELECT 'region', coalesce(region, 'null'), drawn FROM flagged
  UNION ALL SELECT 'publisher', coalesce(publisher, 'null'), drawn FROM flagged
  UNION ALL SELECT 'ads', coalesce(ads::VARCHAR, 'null'), drawn FROM flagged
)
SELECT dimension, value, count(*)::BIGINT AS articles, count(*) FILTER (WHERE drawn)::BIGINT AS sampled,
       count(*) / (SELECT count(*) FROM clean_corpus) AS corpus_share,
       count(*) FILTER (WHERE drawn) / nullif((SELECT count(*) FROM sample), 0) AS sample_share
FROM listed GROUP BY 1, 2"""

BUILD_COHORTS = f"""
WITH {CLEAN_CTE}
SELECT 'wwi' AS cohort, id, title, content FROM clean_corpus
  WHERE NOT ads AND date BETWEEN DATE '1912-01-01' AND DATE '1921-12-31'
UNION ALL SELECT 'ads', id, title, content FROM clean_corpus WHERE ads
UNION ALL SELECT region, id, title, content FROM clean_corpus WHERE region <> 'unknown'"""

FETCH_DOCUMENTS = f"""
WITH {CLEAN_CTE}
SELECT id, publisher, date, title, substring(content, 1, 2000) AS snippet
FROM clean_corpus WHERE id IN (SELECT id FROM doc_topics)"""
