"""DuckDB statements of what the regression and neighbour jobs return.

The neighbour statements compare every pair by brute force, which is what
the pruned search in the library must reproduce exactly.
"""

from broadsheet.plans.topics_sql import _PAIRS, WEIGHTS_CTE

_POINTS = """
sc AS (
  SELECT period, topic,
         CASE WHEN max(weight) OVER (PARTITION BY topic) = min(weight) OVER (PARTITION BY topic) THEN 0.0
              ELSE (weight - min(weight) OVER (PARTITION BY topic))
                   / (max(weight) OVER (PARTITION BY topic) - min(weight) OVER (PARTITION BY topic)) END AS v
  FROM monthly
),
pts AS (
  SELECT p.sign, p.rank, p.topic_a, p.topic_b, x.period, x.v AS x, y.v AS y,
         CASE WHEN ('0x' || substring(md5(x.period || ':1'), 1, 8))::UBIGINT / 4294967296.0 < 0.25
              THEN 'test' ELSE 'train' END AS split
  FROM pairs p JOIN sc x ON x.topic = p.topic_a JOIN sc y ON y.topic = p.topic_b AND y.period = x.period
),
fit AS (
  SELECT sign, rank, topic_a, topic_b,
         count(*) FILTER (WHERE split = 'train')::BIGINT AS train_months,
         count(*) FILTER (WHERE split = 'test')::BIGINT AS test_months,
         CASE WHEN count(*) FILTER (WHERE split = 'train') >= 2
                   AND var_pop(x) FILTER (WHERE split = 'train') > 0
              THEN covar_pop(y, x) FILTER (WHERE split = 'train') / var_pop(x) FILTER (WHERE split = 'train') END AS slope,
         avg(x) FILTER (WHERE split = 'train') AS mx, avg(y) FILTER (WHERE split = 'train') AS my
  FROM pts GROUP BY 1, 2, 3, 4
),
fit2 AS (SELECT *, my - slope * mx AS intercept FROM fit),
scored AS (
  SELECT p.*, f.slope, f.intercept, f.intercept + f.slope * p.x AS pred,
         avg(p.y) OVER (PARTITION BY p.sign, p.rank, p.split) AS ybar
  FROM pts p JOIN fit2 f USING (sign, rank)
)"""

REGRESS_TOPICS = f"""
WITH {WEIGHTS_CTE}, {_PAIRS}, {_POINTS},
st AS (
  SELECT sign, rank,
         sum(power(pred - y, 2)) FILTER (WHERE split = 'train') AS sse_tr,
         sum(power(y - ybar, 2)) FILTER (WHERE split = 'train') AS sst_tr,
         sum(power(pred - y, 2)) FILTER (WHERE split = 'test') AS sse_te,
         sum(power(y - ybar, 2)) FILTER (WHERE split = 'test') AS sst_te,
         avg(power(pred - y, 2)) FILTER (WHERE split = 'test') AS test_mse
  FROM scored GROUP BY 1, 2
)
SELECT f.sign, f.rank, f.topic_a, f.topic_b, f.slope, f.intercept,
       CASE WHEN f.slope IS NOT NULL AND s.sst_tr > 0 THEN 1 - s.sse_tr / s.sst_tr END AS train_r2,
       CASE WHEN f.slope IS NOT NULL THEN s.test_mse END AS test_mse,
       CASE WHEN f.slope IS NOT NULL AND f.test_months >= 2 AND s.sst_te > 0 THEN 1 - s.sse_te / s.sst_te END AS test_r2,
       f.train_months, f.test_months
FROM fit2 f LEFT JOIN st s USING (sign, rank)"""

REGRESSION_RESIDUALS = f"""
WITH {WEIGHTS_CTE}, {_PAIRS}, {_POINTS}
SELECT sign, rank, period, split, x, y, pred AS predicted, pred - y AS residual FROM scored"""

_JS_PAIRS = """
js AS (
  SELECT a.id AS qid, b.id AS id,
         list_sum(list_transform(list_zip(a.theta, b.theta), lambda z:
           CASE WHEN z[1] > 0 THEN z[1] * ln(z[1] / ((z[1] + z[2]) / 2)) ELSE 0 END
         + CASE WHEN z[2] > 0 THEN z[2] * ln(z[2] / ((z[1] + z[2]) / 2)) ELSE 0 END)) / 2 AS divergence
  FROM valid a JOIN valid b ON true
)"""

RELATED_ARTICLES = f"""
WITH {WEIGHTS_CTE}, {_JS_PAIRS},
r AS (SELECT qid, id, divergence, row_number() OVER (PARTITION BY qid ORDER BY round(divergence, 12), id)::INTEGER AS rank
      FROM js WHERE qid <> id)
SELECT qid AS id, rank, id AS related_id, divergence FROM r WHERE rank <= 5"""

SIMILAR_DOCUMENTS = f"""
WITH {WEIGHTS_CTE}, {_JS_PAIRS},
r AS (SELECT qid, id, divergence, row_number() OVER (PARTITION BY qid ORDER BY round(divergence, 12), id)::INTEGER AS rank
      FROM js WHERE qid IN (SELECT id FROM doc_topics))
SELECT qid AS query_id, rank, id, divergence FROM r WHERE rank <= 5"""
