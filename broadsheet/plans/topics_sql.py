"""DuckDB statements of what the topic-weight jobs return."""

from broadsheet.plans.corpus_sql import CLEAN_CTE

WEIGHTS_CTE = f"""{CLEAN_CTE},
kk AS (SELECT count(*) AS k FROM topic_keys),
dt AS (SELECT DISTINCT id, theta FROM doc_topics),
chk AS (
  SELECT id, theta,
    CASE WHEN theta IS NULL OR len(theta) <> (SELECT k FROM kk) THEN 'length'
         WHEN list_bool_or(list_transform(theta, lambda x: x IS NULL OR isnan(x) OR x < 0)) THEN 'value'
         WHEN abs(list_sum(theta) - 1) > 1e-4 THEN 'sum' END AS problem
  FROM dt
),
valid AS (
  SELECT id, theta, (list_position(theta, list_max(theta)) - 1)::INTEGER AS topic, list_max(theta) AS weight
  FROM chk
  WHERE problem IS NULL AND id IN (SELECT id FROM clean_corpus)
    AND id NOT IN (SELECT id FROM chk WHERE problem IS NULL GROUP BY id HAVING count(*) > 1)
),
weighted AS (SELECT v.*, c.region, c.date, c.ads FROM valid v JOIN clean_corpus c USING (id)),
long AS (
  SELECT id, region, date, ads, unnest(range(0, len(theta)))::INTEGER AS topic, unnest(theta) AS w FROM weighted
),
words AS (SELECT topic::INTEGER AS topic, regexp_replace(words, '^\\s+|\\s+$', '', 'g') AS words FROM topic_keys),
dominant AS (
  SELECT w.id, w.region, strftime(w.date, '%Y') AS period, w.topic, w.weight, k.words
  FROM weighted w LEFT JOIN words k USING (topic)
),
yearly AS (
  SELECT strftime(date, '%Y') AS period, topic, avg(w) AS weight, count(*)::BIGINT AS articles
  FROM long WHERE date IS NOT NULL GROUP BY 1, 2
),
monthly AS (
  SELECT strftime(date, '%Y-%m') AS period, topic, avg(w) AS weight, count(*)::BIGINT AS articles
  FROM long WHERE date IS NOT NULL GROUP BY 1, 2
),
dcounts AS (
  SELECT period, topic, count(*)::BIGINT AS count FROM dominant WHERE period IS NOT NULL GROUP BY 1, 2
),
activity AS (
  SELECT coalesce(m.period, d.period) AS period, coalesce(m.topic, d.topic) AS topic,
         coalesce(m.weight, 0.0) AS weight, coalesce(d.count, 0)::BIGINT AS count,
         coalesce(m.weight, 0.0) * coalesce(d.count, 0) AS value
  FROM yearly m FULL JOIN dcounts d ON m.period = d.period AND m.topic = d.topic
),
named_regions AS (SELECT DISTINCT region FROM weighted WHERE region <> 'unknown'),
memb AS (
  SELECT 'all' AS cohort, topic, w FROM long
  UNION ALL SELECT 'wwi', topic, w FROM long WHERE NOT ads AND date BETWEEN DATE '1912-01-01' AND DATE '1921-12-31'
  UNION ALL SELECT 'wwi_others', topic, w FROM long WHERE date IS NOT NULL AND NOT (date BETWEEN DATE '1912-01-01' AND DATE '1921-12-31')
  UNION ALL SELECT 'ads', topic, w FROM long WHERE ads
  UNION ALL SELECT 'ads_others', topic, w FROM long WHERE NOT ads
  UNION ALL SELECT region, topic, w FROM long WHERE region <> 'unknown'
  UNION ALL SELECT 'others:' || r.region, l.topic, l.w FROM long l JOIN named_regions r ON l.region <> r.region
),
sh AS (SELECT cohort, topic, sum(w) AS s, count(*) AS n FROM memb GROUP BY 1, 2),
shares AS (
  SELECT cohort, topic, s / sum(s) OVER (PARTITION BY cohort) AS share, n::BIGINT AS articles FROM sh
)"""

VALIDATE_DOC_TOPICS = f"WITH {WEIGHTS_CTE} SELECT id, theta, topic, weight FROM valid"

DOMINANT_TOPICS = f"WITH {WEIGHTS_CTE} SELECT * FROM dominant"

MEAN_TOPIC_WEIGHT = f"WITH {WEIGHTS_CTE} SELECT * FROM yearly"

MONTHLY_TOPIC_WEIGHT = f"WITH {WEIGHTS_CTE} SELECT * FROM monthly"

REGIONAL_TOPIC_WEIGHT = f"""
WITH {WEIGHTS_CTE}
SELECT region, strftime(date, '%Y') AS period, topic, avg(w) AS weight, count(*)::BIGINT AS articles
FROM long WHERE date IS NOT NULL GROUP BY 1, 2, 3"""

TOPIC_SHARE = f"WITH {WEIGHTS_CTE} SELECT * FROM shares"

DOMINANT_COUNTS = f"WITH {WEIGHTS_CTE} SELECT * FROM dcounts"

DOMINANT_SHARE = f"""
WITH {WEIGHTS_CTE}, c AS (SELECT topic, count(*) AS n FROM dominant GROUP BY topic)
SELECT topic, n::BIGINT AS articles, round(n / (SELECT sum(n) FROM c), 4) AS fraction FROM c"""

TOPIC_ACTIVITY = f"WITH {WEIGHTS_CTE} SELECT * FROM activity"

SIGNIFICANT_TOPICS = f"""
WITH {WEIGHTS_CTE},
s AS (SELECT topic, stddev_samp(value) AS score FROM activity GROUP BY topic),
r AS (SELECT topic, score, row_number() OVER (ORDER BY round(score, 12) DESC NULLS LAST, topic)::INTEGER AS rank FROM s)
SELECT r.rank, r.topic, r.score, k.words FROM r LEFT JOIN words k USING (topic) WHERE r.rank <= 10"""

SIGNIFICANT_TOPICS_BY_REGION = f"""
WITH {WEIGHTS_CTE},
ry AS (
  SELECT region, strftime(date, '%Y') AS period, topic, avg(w) AS weight
  FROM long WHERE date IS NOT NULL GROUP BY 1, 2, 3
),
rc AS (
  SELECT region, period, topic, count(*) AS count FROM dominant WHERE period IS NOT NULL GROUP BY 1, 2, 3
),
act AS (
  SELECT coalesce(m.region, d.region) AS region, coalesce(m.topic, d.topic) AS topic,
         coalesce(m.weight, 0.0) * coalesce(d.count, 0) AS value
  FROM ry m FULL JOIN rc d ON m.region = d.region AND m.period = d.period AND m.topic = d.topic
),
s AS (SELECT region, topic, stddev_samp(value) AS score FROM act GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY round(score, 12) DESC NULLS LAST, topic)::INTEGER AS rank FROM s)
SELECT region, rank, topic, score FROM r WHERE rank <= 10"""

RANK_TOPICS_PER_YEAR = f"""
WITH {WEIGHTS_CTE}
SELECT period, topic, weight, row_number() OVER (PARTITION BY period ORDER BY round(weight, 12) DESC, topic)::INTEGER AS rank
FROM yearly"""

HOTTEST_TOPICS = f"""
WITH {WEIGHTS_CTE},
r AS (SELECT period, topic, weight, row_number() OVER (PARTITION BY period ORDER BY round(weight, 12) DESC, topic) AS rank FROM yearly),
hot AS (SELECT topic, count(*) FILTER (WHERE rank <= 1)::BIGINT AS periods_on_top FROM r GROUP BY topic)
SELECT r.topic, r.period, r.weight, r.rank <= 1 AS top, h.periods_on_top
FROM r JOIN hot h USING (topic) WHERE h.periods_on_top > 0"""

MOST_DISTINCT_DOCUMENTS = f"""
WITH {WEIGHTS_CTE},
a AS (SELECT 'all' AS scope, row_number() OVER (ORDER BY weight DESC, id)::INTEGER AS rank, id, topic, weight FROM dominant),
b AS (SELECT region AS scope, row_number() OVER (PARTITION BY region ORDER BY weight DESC, id)::INTEGER AS rank,
             id, topic, weight FROM dominant)
SELECT * FROM a WHERE rank <= 3 UNION ALL SELECT * FROM b WHERE rank <= 3"""

REPRESENTATIVE_DOCUMENTS = f"""
WITH {WEIGHTS_CTE},
r AS (SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, id)::INTEGER AS rank, id, weight FROM dominant)
SELECT r.topic, r.rank, r.id, r.weight, c.title FROM r JOIN clean_corpus c USING (id) WHERE r.rank <= 1"""

TOP_TOPICS = f"""
WITH {WEIGHTS_CTE},
r AS (
  SELECT cohort, topic, share, row_number() OVER (PARTITION BY cohort ORDER BY round(share, 12) DESC, topic)::INTEGER AS rank
  FROM shares WHERE cohort NOT LIKE 'others:%' AND cohort NOT IN ('wwi_others', 'ads_others')
)
SELECT r.cohort, r.rank, r.topic, r.share, k.words FROM r LEFT JOIN words k USING (topic)
WHERE r.rank <= CASE WHEN r.cohort IN ('all', 'wwi', 'ads') THEN 20 ELSE 4 END"""

DOCUMENT_TOP_TOPICS = f"""
WITH {WEIGHTS_CTE},
l AS (SELECT id, unnest(range(0, len(theta)))::INTEGER AS topic, unnest(theta) AS weight FROM valid),
r AS (SELECT id, topic, weight, row_number() OVER (PARTITION BY id ORDER BY weight DESC, topic)::INTEGER AS rank FROM l)
SELECT r.id, r.rank, r.topic, r.weight, k.words FROM r LEFT JOIN words k USING (topic) WHERE r.rank <= 5"""

SCALED_TOPIC_HEATMAP = f"""
WITH {WEIGHTS_CTE},
m AS (SELECT *, min(weight) OVER (PARTITION BY period) AS lo, max(weight) OVER (PARTITION BY period) AS hi FROM yearly)
SELECT period, topic, weight, CASE WHEN hi = lo THEN 0.0 ELSE (weight - lo) / (hi - lo) END AS scaled FROM m"""

CONTRAST_TOPICS = f"""
WITH {WEIGHTS_CTE},
pairs AS (
  SELECT c.cohort, c.topic, c.share AS cohort_share, o.share AS others_share
  FROM shares c JOIN shares o ON c.topic = o.topic AND (
       (c.cohort = 'wwi' AND o.cohort = 'wwi_others') OR (c.cohort = 'ads' AND o.cohort = 'ads_others')
    OR (o.cohort = 'others:' || c.cohort))
),
s AS (SELECT *, CASE WHEN cohort_share = 0 THEN NULL ELSE abs(cohort_share - others_share) / cohort_share END AS score FROM pairs),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY round(score, 12) DESC NULLS LAST, topic)::INTEGER AS rank FROM s)
SELECT cohort, rank, topic, cohort_share, others_share, score FROM r WHERE rank <= 10"""

_REGION_SHARES = """
rs AS (
  SELECT * FROM shares
  WHERE cohort NOT LIKE 'others:%' AND cohort NOT IN ('all', 'wwi', 'wwi_others', 'ads', 'ads_others', 'unknown')
)"""

DIVERGENT_TOPICS = f"""
WITH {WEIGHTS_CTE}, {_REGION_SHARES},
sc AS (
  SELECT *, min(share) OVER (PARTITION BY cohort) AS lo, max(share) OVER (PARTITION BY cohort) AS hi FROM rs
),
s AS (
  SELECT topic, stddev_samp(CASE WHEN hi = lo THEN 0.0 ELSE (share - lo) / (hi - lo) END) AS score,
         avg(share) AS mean_share
  FROM sc GROUP BY topic
),
r AS (SELECT *, row_number() OVER (ORDER BY round(score, 12) DESC NULLS LAST, topic)::INTEGER AS rank FROM s)
SELECT rank, topic, score, mean_share FROM r WHERE rank <= 10"""

REGION_DIVERGENCE = f"""
WITH {WEIGHTS_CTE}, {_REGION_SHARES},
j AS (
  SELECT a.cohort AS region_a, b.cohort AS region_b, a.share AS p, b.share AS q
  FROM rs a JOIN rs b ON a.topic = b.topic AND a.cohort < b.cohort
)
SELECT region_a, region_b,
       sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
         + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2 AS js
FROM j GROUP BY 1, 2"""

EVENT_TOPICS = f"""
WITH {WEIGHTS_CTE},
e AS (SELECT topic, avg(weight) AS event FROM yearly WHERE period::INTEGER BETWEEN 1899 AND 1902 GROUP BY topic),
s AS (
  SELECT e.topic, e.event, b.share AS baseline, (e.event - b.share) / b.share AS score
  FROM e JOIN shares b ON b.cohort = 'all' AND b.topic = e.topic
),
r AS (SELECT *, row_number() OVER (ORDER BY round(score, 12) DESC, topic)::INTEGER AS rank FROM s)
SELECT rank, topic, event, baseline, score FROM r WHERE rank <= 10"""

TOPIC_PROFILE = f"""
WITH {WEIGHTS_CTE},
q AS (
  SELECT period, topic, count(*) AS count, quantile_cont(weight, 0.25) AS q1,
         quantile_cont(weight, 0.5) AS median, quantile_cont(weight, 0.75) AS q3
  FROM dominant WHERE period IS NOT NULL GROUP BY 1, 2
)
SELECT y.period, y.topic, y.weight, coalesce(q.count, 0)::BIGINT AS count, q.q1, q.median, q.q3,
       y.period::INTEGER BETWEEN 1912 AND 1921 AS in_event
FROM yearly y LEFT JOIN q USING (period, topic)"""

PERIOD_COVERAGE = f"""
WITH {WEIGHTS_CTE},
l AS (SELECT DISTINCT strftime(date, '%Y') AS period FROM clean_corpus WHERE date IS NOT NULL),
r AS (SELECT DISTINCT period FROM yearly)
SELECT coalesce(l.period, r.period) AS period, l.period IS NOT NULL AS in_corpus, r.period IS NOT NULL AS in_topics
FROM l FULL JOIN r USING (period)"""

EXPORT_ORDERED_SERIES = f"""
WITH {WEIGHTS_CTE}
SELECT row_number() OVER (ORDER BY period, topic)::BIGINT AS line_no, period, topic, weight FROM yearly"""

DROP_NOISE_DOCUMENTS = f"""
WITH {WEIGHTS_CTE},
labels AS (
  SELECT try_cast(split_part(t, chr(9), 1) AS DOUBLE)::INTEGER AS topic,
         regexp_replace(split_part(t, chr(9), 2), '^\\s+|\\s+$', '', 'g') AS label, line_no
  FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t, line_no FROM word_lists WHERE list = 'topic_labels')
  WHERE t <> '' AND strpos(t, chr(9)) > 0
),
first_label AS (SELECT topic, arg_min(label, line_no) AS label FROM labels WHERE topic IS NOT NULL GROUP BY topic),
noise AS (SELECT topic FROM first_label WHERE lower(label) = 'bad ocr')
SELECT * FROM clean_corpus WHERE id NOT IN (SELECT id FROM valid WHERE topic IN (SELECT topic FROM noise))"""

KEYWORD_WEIGHTS = """
WITH w AS (
  SELECT topic::INTEGER AS topic,
         list_filter(string_split(regexp_replace(words, '^\\s+|\\s+$', '', 'g'), ' '), lambda x: x <> '') AS ws
  FROM topic_keys
),
l AS (SELECT topic, len(ws) AS n, unnest(range(0, len(ws)))::INTEGER AS position, unnest(ws) AS word FROM w)
SELECT topic, position, word, (n - position) / (n * (n + 1) / 2.0) AS weight FROM l"""

KEYWORD_FREQUENCY = """
WITH w AS (
  SELECT unnest(list_filter(regexp_split_to_array(regexp_replace(words, '^\\s+|\\s+$', '', 'g'), '\\s+'), lambda x: x <> '')) AS word
  FROM topic_keys
),
c AS (SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count FROM c
ORDER BY count DESC, word LIMIT 1000"""

LABEL_TOPICS = """
WITH labels AS (
  SELECT try_cast(split_part(t, chr(9), 1) AS DOUBLE)::INTEGER AS topic,
         nullif(regexp_replace(split_part(t, chr(9), 2), '^\\s+|\\s+$', '', 'g'), '') AS label, line_no
  FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t, line_no FROM word_lists WHERE list = 'topic_labels')
  WHERE t <> ''
),
first_label AS (SELECT topic, arg_min(label, line_no) AS label FROM labels WHERE topic IS NOT NULL GROUP BY topic)
SELECT k.topic::INTEGER AS topic, f.label, substring(k.words, 1, 60) || '...' AS short_label
FROM topic_keys k LEFT JOIN first_label f ON f.topic = k.topic"""

READ_TOPIC_KEYS = """
WITH w AS (
  SELECT topic::INTEGER AS topic, alpha,
         list_filter(string_split(regexp_replace(words, '^\\s+|\\s+$', '', 'g'), ' '), lambda x: x <> '') AS words
  FROM topic_keys
)
SELECT topic, alpha, alpha / sum(alpha) OVER () AS share, words, len(words)::INTEGER AS n_words FROM w"""

TOPIC_CORRELATION = f"""
WITH {WEIGHTS_CTE},
c AS (SELECT period, topic, weight - avg(weight) OVER (PARTITION BY topic) AS d FROM monthly),
j AS (SELECT a.topic AS topic_a, b.topic AS topic_b, a.d AS da, b.d AS db FROM c a JOIN c b ON a.period = b.period AND a.topic < b.topic),
g AS (SELECT topic_a, topic_b, sum(da * db) AS sab, sum(da * da) AS saa, sum(db * db) AS sbb, count(*) AS n FROM j GROUP BY 1, 2)
SELECT topic_a, topic_b,
       CASE WHEN n >= 2 AND saa * sbb > 0 THEN greatest(-1.0, least(1.0, sab / sqrt(saa * sbb))) END AS corr,
       n::BIGINT AS n_periods
FROM g"""

CORRELATION_PERIODS = f"""
WITH overall AS ({TOPIC_CORRELATION}), {WEIGHTS_CTE},
months AS (SELECT DISTINCT period, left(period, 4)::INTEGER AS year FROM monthly),
windows AS (
  SELECT s.start, m.period FROM months m JOIN (SELECT DISTINCT year AS start FROM months) s ON m.year BETWEEN s.start AND s.start + 9
),
enough AS (SELECT start FROM windows GROUP BY start HAVING count(*) >= 24),
c AS (
  SELECT start, period, topic, weight - avg(weight) OVER w AS d, min(weight) OVER w < max(weight) OVER w AS varies
  FROM monthly JOIN windows USING (period) WHERE start IN (SELECT start FROM enough) WINDOW w AS (PARTITION BY start, topic)
),
g AS (
  SELECT a.start, a.topic AS topic_a, b.topic AS topic_b, count(*) AS months,
         greatest(-1.0, least(1.0, sum(a.d * b.d) / sqrt(sum(a.d * a.d) * sum(b.d * b.d)))) AS corr
  FROM c a JOIN c b ON a.start = b.start AND a.period = b.period AND a.topic < b.topic WHERE a.varies AND b.varies GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY topic_a, topic_b ORDER BY round(abs(corr), 9) DESC, start) AS n FROM g)
SELECT topic_a, topic_b, b.start, b.months::BIGINT AS months, b.corr, o.corr AS overall
FROM overall o LEFT JOIN (SELECT * FROM best WHERE n = 1) b USING (topic_a, topic_b)"""

_PAIRS = f"""
c AS (SELECT period, topic, weight - avg(weight) OVER (PARTITION BY topic) AS d FROM monthly),
j AS (SELECT a.topic AS topic_a, b.topic AS topic_b, a.d AS da, b.d AS db FROM c a JOIN c b ON a.period = b.period AND a.topic < b.topic),
g AS (SELECT topic_a, topic_b, sum(da * db) AS sab, sum(da * da) AS saa, sum(db * db) AS sbb, count(*) AS n FROM j GROUP BY 1, 2),
corr AS (
  SELECT topic_a, topic_b,
         CASE WHEN n >= 2 AND saa * sbb > 0 THEN greatest(-1.0, least(1.0, sab / sqrt(saa * sbb))) END AS corr
  FROM g
),
pos AS (SELECT 'positive' AS sign, row_number() OVER (ORDER BY round(corr, 12) DESC, topic_a, topic_b)::INTEGER AS rank, *
        FROM corr WHERE corr IS NOT NULL),
neg AS (SELECT 'negative' AS sign, row_number() OVER (ORDER BY round(corr, 12) ASC, topic_a, topic_b)::INTEGER AS rank, *
        FROM corr WHERE corr IS NOT NULL),
pairs AS (SELECT * FROM pos WHERE rank <= 5 UNION ALL SELECT * FROM neg WHERE rank <= 5)"""

CORRELATED_PAIRS = f"WITH {WEIGHTS_CTE}, {_PAIRS} SELECT sign, rank, topic_a, topic_b, corr FROM pairs"

TOPICS_IN_PAIRS = f"""
WITH {WEIGHTS_CTE}, {_PAIRS},
t AS (SELECT sign, topic_a AS topic FROM pairs UNION ALL SELECT sign, topic_b FROM pairs WHERE topic_b <> topic_a)
SELECT sign, topic, count(*)::BIGINT AS pairs FROM t GROUP BY 1, 2"""
