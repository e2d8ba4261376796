"""Reference SQL (DuckDB dialect) for the clustering panel, correlations and distances."""

from weekcast.plans.categories_oracle import _CAT, STATIC_CLUSTER_MAP_SQL, UNMAPPED_CATEGORIES_SQL

_PANEL = f"""WITH completed AS (
  SELECT *, {_CAT} AS category_level FROM demand_weeks
  WHERE begin_of_week < DATE '2024-12-16' AND begin_of_week >= DATE '2018-01-01'
), cw AS (
  SELECT category_level, begin_of_week, coalesce(sum(qty_capped), 0) AS s, coalesce(sum(num_instock_items), 0) AS st
  FROM completed GROUP BY 1, 2
), lr AS (
  SELECT category_level, begin_of_week,
         CASE WHEN st <> 0 AND s / st > -1 THEN ln(1 + s / st) ELSE 0.0 END AS v
  FROM cw
), weeks AS (
  SELECT DISTINCT begin_of_week FROM lr
), cats AS (
  SELECT DISTINCT category_level FROM lr
), panel AS (
  SELECT w.begin_of_week, c.category_level, coalesce(lr.v, 0.0) AS value
  FROM weeks w CROSS JOIN cats c LEFT JOIN lr USING (begin_of_week, category_level)
), flat AS (
  SELECT category_level, min(value) AS value, count(*) AS weeks FROM panel GROUP BY 1 HAVING min(value) = max(value)
), kept AS (
  SELECT * FROM panel WHERE category_level NOT IN (SELECT category_level FROM flat)
), corr AS (
  SELECT a.category_level AS category_a, b.category_level AS category_b,
         CASE WHEN a.category_level = b.category_level THEN 1.0
              ELSE greatest(-1.0, least(1.0, corr(a.value, b.value))) END AS r
  FROM kept a JOIN kept b USING (begin_of_week) GROUP BY 1, 2
), dist AS (
  SELECT category_a, category_b, sqrt(greatest(0.0, 2 * (1 - r))) AS d FROM corr
)"""

CATEGORY_PANEL_SQL = _PANEL + """
SELECT begin_of_week, category_level, value FROM panel"""

STANDARDIZED_CATEGORY_RATES_SQL = _PANEL + """
SELECT begin_of_week, category_level,
       CASE WHEN stddev_pop(value) OVER (PARTITION BY category_level) > 0
            THEN (value - avg(value) OVER (PARTITION BY category_level))
                 / stddev_pop(value) OVER (PARTITION BY category_level)
            ELSE 0.0 END AS z
FROM panel"""

FLAT_CATEGORIES_SQL = _PANEL + """
SELECT category_level, value, weeks FROM flat"""

CATEGORY_CORRELATION_SQL = _PANEL + """
SELECT category_a, category_b, r FROM corr"""

CORRELATION_DISTANCE_SQL = _PANEL + """
SELECT category_a, category_b, d FROM dist"""

PROFILE_DISTANCE_SQL = _PANEL + """
SELECT a.category_a, b.category_a AS category_b, sqrt(sum((a.d - b.d) * (a.d - b.d))) AS e
FROM dist a JOIN dist b ON a.category_b = b.category_b
GROUP BY 1, 2"""


def _plain(text: str) -> str:
    return f"regexp_replace(lower(nfc_normalize({text})), '\\s', '', 'g')"


CLUSTER_MAP_SUGGESTIONS_SQL = f"""WITH missed AS (
  SELECT category_level, {_plain('category_level')} AS p FROM ({UNMAPPED_CATEGORIES_SQL})
), labelled AS (
  SELECT category_level, CASE
    WHEN contains(p, 'sonnen') THEN 'Sonnenpflege'
    WHEN contains(p, 'nischenpflege') OR contains(p, 'detox') OR contains(p, 'anti-aging') THEN 'Pflege_Gesichtspflege'
    WHEN contains(p, 'wimpern') THEN 'Pflege_Augenpflege'
    WHEN contains(p, 'accessoire') OR contains(p, 'zubehör') THEN 'Accessoire'
    ELSE category_level END AS label
  FROM missed
), by_text AS (
  SELECT l.category_level, arg_min(m.cluster, m.category_level) AS cluster
  FROM labelled l JOIN cluster_map m ON {_plain('l.label')} = {_plain('m.category_level')} GROUP BY 1
), likeness AS (
  SELECT c.category_a AS category_level, s.cluster, avg(c.r) AS r
  FROM ({CATEGORY_CORRELATION_SQL}) c JOIN ({STATIC_CLUSTER_MAP_SQL}) s ON s.category_level = c.category_b GROUP BY 1, 2
), best AS (
  SELECT * FROM likeness QUALIFY row_number() OVER (PARTITION BY category_level ORDER BY round(r, 9) DESC, cluster) = 1
)
SELECT m.category_level, coalesce(t.cluster, b.cluster) AS cluster,
       CASE WHEN t.cluster IS NOT NULL THEN 'text' WHEN b.cluster IS NOT NULL THEN 'pattern' END AS basis,
       CASE WHEN t.cluster IS NULL THEN b.r END AS similarity
FROM missed m LEFT JOIN by_text t USING (category_level) LEFT JOIN best b USING (category_level)"""
