"""DuckDB statements of what the text jobs return."""

from broadsheet.plans.corpus_sql import CLEAN_CTE
from broadsheet.plans.topics_sql import LABEL_TOPICS, WEIGHTS_CTE

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

TOKENS_CTE = f"""{CLEAN_CTE},
tokens AS (
  SELECT id, regexp_extract_all(lower(coalesce(title, '') || ' ' || content), '\\p{{L}}[\\p{{L}}\\p{{P}}]+\\p{{L}}', 0) AS tokens
  FROM clean_corpus
),
stop AS (
  SELECT list(DISTINCT lower(w)) AS words FROM (
    SELECT unnest(regexp_split_to_array({_TRIM.format('line')}, '\\s+')) AS w FROM word_lists WHERE list = 'stopwords'
  ) WHERE w <> ''
),
kept AS (
  SELECT t.id, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM tokens t LEFT JOIN (
    SELECT id, list(w ORDER BY i) AS tokens
    FROM (SELECT id, unnest(tokens) AS w, unnest(range(1, len(tokens) + 1)) AS i FROM tokens)
    WHERE w NOT IN (SELECT unnest(words) FROM stop) GROUP BY id
  ) k USING (id)
),
n_clean AS (SELECT count(*) AS n FROM clean_corpus),
vocab AS (
  SELECT term, tf, df, (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_id FROM (
    SELECT term, count(*)::BIGINT AS tf, count(DISTINCT id)::BIGINT AS df
    FROM (SELECT id, unnest(tokens) AS term FROM kept) GROUP BY term
  )
),
pruned AS (
  SELECT term, tf, df, idf, (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_id FROM (
    SELECT term, tf, df, ln((SELECT n FROM n_clean) / df) AS idf FROM vocab
  ) WHERE idf BETWEEN 0 AND 8
),
dictionary AS (
  SELECT lower(split_part(t, ' ', 1)) AS term, max(try_cast(split_part(t, ' ', 2) AS DOUBLE))::BIGINT AS count
  FROM (SELECT {_TRIM.format('line')} AS t FROM word_lists WHERE list = 'dictionary')
  WHERE t <> '' AND split_part(t, ' ', 1) <> '' GROUP BY 1
),
lexicon AS (
  SELECT word, arg_min(polarity, line_no) AS polarity, arg_min(subjectivity, line_no) AS subjectivity FROM (
    SELECT lower(split_part(t, chr(9), 1)) AS word, try_cast(split_part(t, chr(9), 2) AS DOUBLE) AS polarity,
           try_cast(split_part(t, chr(9), 3) AS DOUBLE) AS subjectivity, line_no
    FROM (SELECT {_TRIM.format('line')} AS t, line_no FROM word_lists WHERE list = 'lexicon') WHERE t <> ''
  ) GROUP BY word
)"""

TOKENIZE_ARTICLES = f"WITH {TOKENS_CTE} SELECT id, tokens, len(tokens)::INTEGER AS n_tokens FROM tokens"

REMOVE_STOPWORDS = f"WITH {TOKENS_CTE} SELECT id, tokens, len(tokens)::INTEGER AS n_tokens FROM kept"

TOKEN_NGRAMS = f"""
WITH {TOKENS_CTE}
SELECT id, CASE WHEN len(tokens) >= 2
                THEN list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])
                ELSE []::VARCHAR[] END AS ngrams
FROM tokens"""

BUILD_VOCABULARY = f"WITH {TOKENS_CTE} SELECT term_id, term, tf, df FROM vocab"

PRUNE_VOCABULARY = f"WITH {TOKENS_CTE} SELECT term_id, term, tf, df, idf FROM pruned"

BAG_OF_WORDS = f"""
WITH {TOKENS_CTE},
c AS (SELECT id, term, count(*)::BIGINT AS count FROM (SELECT id, unnest(tokens) AS term FROM kept) GROUP BY 1, 2)
SELECT c.id, p.term_id, c.count FROM c JOIN pruned p USING (term)"""

TF_IDF = f"""
WITH {TOKENS_CTE},
c AS (SELECT id, term, count(*)::BIGINT AS tf FROM (SELECT id, unnest(tokens) AS term FROM kept) GROUP BY 1, 2)
SELECT c.id, c.term, c.tf,
       CASE WHEN v.df < 10 THEN 0.0 ELSE c.tf * ln(((SELECT n FROM n_clean) + 1.0) / (v.df + 1.0)) END AS weight
FROM c JOIN vocab v USING (term)"""

OCR_QUALITY = f"""
WITH {TOKENS_CTE},
u AS (SELECT id, unnest(tokens) AS term FROM tokens),
c AS (
  SELECT u.id, count(*) AS n, count(*) FILTER (WHERE d.term IS NULL) AS unknown
  FROM u LEFT JOIN dictionary d USING (term) GROUP BY u.id
)
SELECT t.id, coalesce(c.n, 0)::INTEGER AS n_tokens, coalesce(c.unknown, 0)::INTEGER AS n_unknown,
       CASE WHEN coalesce(c.n, 0) > 0 THEN c.unknown / c.n END AS unknown_share
FROM tokens t LEFT JOIN c USING (id)"""

WORD_HISTORY = f"""
WITH {TOKENS_CTE},
uses AS (SELECT strftime(c.date, '%Y') AS year, k.id, unnest(k.tokens) AS term FROM kept k JOIN clean_corpus c USING (id) WHERE c.date IS NOT NULL),
totals AS (SELECT year, count(*) AS total FROM uses GROUP BY year)
SELECT term, year, count(*)::BIGINT AS count, count(DISTINCT id)::BIGINT AS articles, count(*) / any_value(total) AS share
FROM uses JOIN totals USING (year) WHERE term IN (SELECT term FROM pruned) GROUP BY term, year"""

FIND_NOISE_TOPICS = f"""
WITH {TOKENS_CTE}, {WEIGHTS_CTE.removeprefix(CLEAN_CTE).removeprefix(",")},
ocr AS (
  SELECT t.id, count(u.term) AS n, count(u.term) FILTER (WHERE d.term IS NULL) AS unknown
  FROM tokens t LEFT JOIN (SELECT id, unnest(tokens) AS term FROM tokens) u USING (id) LEFT JOIN dictionary d ON d.term = u.term GROUP BY t.id
),
unknown_shares AS (
  SELECT topic, sum(w * unknown) / nullif(sum(w * n), 0) AS unknown_share
  FROM (SELECT id, unnest(theta) AS w, unnest(range(len(theta))) AS topic FROM valid) JOIN ocr USING (id) GROUP BY topic
),
key_list AS (SELECT topic, lower(unnest(string_split(regexp_replace(words, '^\\s+|\\s+$', '', 'g'), ' '))) AS word FROM topic_keys),
unknown_words AS (SELECT topic, count(*) AS n FROM key_list WHERE word <> '' AND word NOT IN (SELECT term FROM dictionary) GROUP BY topic),
named AS ({LABEL_TOPICS})
SELECT k.topic::INTEGER AS topic, row_number() OVER (ORDER BY round(s.unknown_share, 9) DESC NULLS LAST, k.topic)::INTEGER AS rank,
       s.unknown_share, coalesce(u.n, 0)::INTEGER AS unknown_keys, l.label
FROM topic_keys k LEFT JOIN unknown_shares s USING (topic) LEFT JOIN unknown_words u USING (topic) LEFT JOIN named l ON l.topic = k.topic"""

DOCUMENT_SENTIMENT = f"""
WITH {TOKENS_CTE},
u AS (SELECT id, unnest(tokens) AS word FROM tokens),
c AS (
  SELECT u.id, count(l.word) AS matched, avg(l.polarity) AS p, avg(l.subjectivity) AS s
  FROM u JOIN lexicon l USING (word) GROUP BY u.id
)
SELECT t.id, coalesce(c.matched, 0)::INTEGER AS matched, coalesce(c.p, 0.0) AS polarity,
       coalesce(c.s, 0.0) AS subjectivity
FROM tokens t LEFT JOIN c USING (id)"""

_TOPIC_TONE = """
kw AS (
  SELECT topic::INTEGER AS topic,
         unnest(list_filter(string_split(regexp_replace(words, '^\\s+|\\s+$', '', 'g'), ' '), lambda x: x <> '')) AS word
  FROM topic_keys
),
tt AS (
  SELECT k.topic, count(l.word)::INTEGER AS matched, coalesce(avg(l.polarity), 0.0) AS polarity
  FROM (SELECT topic::INTEGER AS topic FROM topic_keys) k
  LEFT JOIN (SELECT kw.topic, l.word, l.polarity FROM kw JOIN lexicon l USING (word)) l USING (topic)
  GROUP BY k.topic
),
tone AS (
  SELECT topic, matched, polarity,
         CASE WHEN max(polarity) OVER () = min(polarity) OVER () THEN 0.0
              ELSE (polarity - min(polarity) OVER ()) / (max(polarity) OVER () - min(polarity) OVER ()) END AS scaled
  FROM tt
)"""

TOPIC_SENTIMENT = f"WITH {TOKENS_CTE}, {_TOPIC_TONE} SELECT topic, matched, polarity, scaled FROM tone"

SENTIMENT_OVER_TIME = f"""
WITH {WEIGHTS_CTE},
lexicon AS (
  SELECT word, arg_min(polarity, line_no) AS polarity FROM (
    SELECT lower(split_part(t, chr(9), 1)) AS word, try_cast(split_part(t, chr(9), 2) AS DOUBLE) AS polarity, line_no
    FROM (SELECT {_TRIM.format('line')} AS t, line_no FROM word_lists WHERE list = 'lexicon') WHERE t <> ''
  ) GROUP BY word
),
{_TOPIC_TONE},
s AS (SELECT y.period, sum(y.weight * t.scaled) AS score FROM yearly y JOIN tone t USING (topic) GROUP BY y.period)
SELECT period, score,
       CASE WHEN max(score) OVER () = min(score) OVER () THEN 0.0
            ELSE (score - min(score) OVER ()) / (max(score) OVER () - min(score) OVER ()) END AS scaled
FROM s"""

_PAIR_COUNTS = """
pos AS (SELECT id, unnest(tokens) AS w, unnest(range(1, len(tokens) + 1)) AS i FROM {src}),
uni AS (SELECT w, count(*) AS n FROM pos GROUP BY w),
big AS (
  SELECT a.w AS w1, b.w AS w2, count(*) AS freq FROM pos a JOIN pos b ON a.id = b.id AND b.i = a.i + 1 GROUP BY 1, 2
)"""

BIGRAM_COLLOCATIONS = f"""
WITH {TOKENS_CTE}, {_PAIR_COUNTS.format(src='kept')},
s AS (
  SELECT b.w1 AS word1, b.w2 AS word2, b.freq::BIGINT AS freq,
         log2(b.freq * (SELECT sum(n) FROM uni) / (ua.n * ub.n)) AS pmi
  FROM big b JOIN uni ua ON ua.w = b.w1 JOIN uni ub ON ub.w = b.w2 WHERE b.freq >= 100
)
SELECT row_number() OVER (ORDER BY round(pmi, 12) DESC, word1, word2)::INTEGER AS rank, word1, word2, freq, pmi
FROM s ORDER BY round(pmi, 12) DESC, word1, word2 LIMIT 1000"""

LEARN_PHRASES = f"""
WITH {TOKENS_CTE}, {_PAIR_COUNTS.format(src='tokens')},
v AS (SELECT (SELECT count(*) FROM uni) + (SELECT count(*) FROM big) AS v)
SELECT * FROM (
  SELECT b.w1 AS word1, b.w2 AS word2, b.freq::BIGINT AS freq,
         (b.freq - 5) * (SELECT v FROM v) / (ua.n * ub.n) AS score
  FROM big b JOIN uni ua ON ua.w = b.w1 JOIN uni ub ON ub.w = b.w2
) WHERE score > 100"""

TRIGRAM_COLLOCATIONS = f"""
WITH {TOKENS_CTE}, {_PAIR_COUNTS.format(src='kept')},
skip AS (
  SELECT a.w AS w1, b.w AS w3, count(*) AS n FROM pos a JOIN pos b ON a.id = b.id AND b.i = a.i + 2 GROUP BY 1, 2
),
tri AS (
  SELECT a.w AS w1, b.w AS w2, c.w AS w3, count(*) AS n_abc
  FROM pos a JOIN pos b ON a.id = b.id AND b.i = a.i + 1 JOIN pos c ON c.id = a.id AND c.i = a.i + 2
  GROUP BY 1, 2, 3 HAVING count(*) >= 100
),
tot AS (SELECT sum(n)::DOUBLE AS t FROM uni),
j AS (
  SELECT t.w1, t.w2, t.w3, t.n_abc, ab.freq AS n_ab, bc.freq AS n_bc, ac.n AS n_ac,
         ua.n::DOUBLE AS n_a, ub.n::DOUBLE AS n_b, uc.n::DOUBLE AS n_c, (SELECT t FROM tot) AS tt
  FROM tri t
  JOIN big ab ON ab.w1 = t.w1 AND ab.w2 = t.w2 JOIN big bc ON bc.w1 = t.w2 AND bc.w2 = t.w3
  JOIN skip ac ON ac.w1 = t.w1 AND ac.w3 = t.w3
  JOIN uni ua ON ua.w = t.w1 JOIN uni ub ON ub.w = t.w2 JOIN uni uc ON uc.w = t.w3
),
cells AS (
  SELECT *, n_abc AS o111, n_bc - n_abc AS o011, n_ac - n_abc AS o101, n_ab - n_abc AS o110 FROM j
),
cells2 AS (
  SELECT *, n_c - o111 - o011 - o101 AS o001, n_b - o111 - o011 - o110 AS o010, n_a - o111 - o101 - o110 AS o100 FROM cells
),
cells3 AS (SELECT *, tt - o111 - o011 - o101 - o110 - o001 - o010 - o100 AS o000 FROM cells2),
chi AS (
  SELECT w1, w2, w3, n_abc,
    power(o111 - n_a * n_b * n_c / (tt * tt), 2) / (n_a * n_b * n_c / (tt * tt))
  + power(o011 - (tt - n_a) * n_b * n_c / (tt * tt), 2) / ((tt - n_a) * n_b * n_c / (tt * tt))
  + power(o101 - n_a * (tt - n_b) * n_c / (tt * tt), 2) / (n_a * (tt - n_b) * n_c / (tt * tt))
  + power(o110 - n_a * n_b * (tt - n_c) / (tt * tt), 2) / (n_a * n_b * (tt - n_c) / (tt * tt))
  + power(o001 - (tt - n_a) * (tt - n_b) * n_c / (tt * tt), 2) / ((tt - n_a) * (tt - n_b) * n_c / (tt * tt))
  + power(o010 - (tt - n_a) * n_b * (tt - n_c) / (tt * tt), 2) / ((tt - n_a) * n_b * (tt - n_c) / (tt * tt))
  + power(o100 - n_a * (tt - n_b) * (tt - n_c) / (tt * tt), 2) / (n_a * (tt - n_b) * (tt - n_c) / (tt * tt))
  + power(o000 - (tt - n_a) * (tt - n_b) * (tt - n_c) / (tt * tt), 2) / ((tt - n_a) * (tt - n_b) * (tt - n_c) / (tt * tt))
    AS chi2
  FROM cells3
)
SELECT row_number() OVER (ORDER BY chi2 DESC, w1, w2, w3)::INTEGER AS rank, w1 AS word1, w2 AS word2, w3 AS word3,
       n_abc::BIGINT AS freq, chi2
FROM chi ORDER BY chi2 DESC, w1, w2, w3 LIMIT 1000"""

BUILD_PHRASE_LIST = f"""
WITH b AS (
  SELECT list, line_no, string_split({_TRIM.format('line')}, chr(9)) AS f FROM word_lists
  WHERE list IN ('bigrams_1', 'bigrams_2') AND line_no > 12
),
k AS (SELECT list, line_no, try_cast(f[2] AS BIGINT) AS freq, f[3] AS word1, f[4] AS word2 FROM b)
SELECT list, line_no::INTEGER AS line_no, concat_ws(' ', word1, word2) AS phrase, freq,
       row_number() OVER (ORDER BY freq DESC, list, line_no)::INTEGER AS rank
FROM k WHERE freq >= 100"""

NORMALIZE_TERMS = f"""
WITH {TOKENS_CTE},
forms AS (
  SELECT term, arg_min(form, line_no) AS form FROM (
    SELECT lower(split_part(t, chr(9), 1)) AS term, split_part(t, chr(9), 2) AS form, line_no
    FROM (SELECT {_TRIM.format('line')} AS t, line_no FROM word_lists WHERE list = 'term_forms')
    WHERE t <> '' AND strpos(t, chr(9)) > 0
  ) GROUP BY term
),
p AS (SELECT id, unnest(tokens) AS term, unnest(range(1, len(tokens) + 1)) AS i FROM kept),
m AS (SELECT p.id, list(coalesce(f.form, p.term) ORDER BY p.i) AS tokens FROM p LEFT JOIN forms f USING (term) GROUP BY p.id)
SELECT k.id, coalesce(m.tokens, []::VARCHAR[]) AS tokens FROM kept k LEFT JOIN m USING (id)"""
