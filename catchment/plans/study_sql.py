"""Reference SQL (DuckDB, over the raw tables registered as views) for the study's local-route jobs.

Each constant is one statement stating what the job of the same name returns, written the plain way: a
brute-force distance comparison of every college and business, whole-table windows for ids and ranks. The
statements are built from shared common table expressions, one per stage of the study.
"""

from __future__ import annotations

# Matching key of a name: lower case, runs of non-letters/non-digits as one space, trimmed.
_KEY = "trim(regexp_replace(lower({0}), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))"
# Plain decimal number check, used after removing separators.
_DECIMAL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), {_DECIMAL}) THEN CAST(trim({expr}) AS DOUBLE) END"


def third_from_end(expr: str) -> str:
    return f"CASE WHEN len(string_split({expr}, ',')) >= 3 THEN trim(string_split({expr}, ',')[-3]) END"


MERGE_ORDER = "source_rank * 100000000000000 + row_ord"

LISTING_CTES = """
last_directory AS (
  SELECT * FROM directory_rows
  QUALIFY row_number() OVER (PARTITION BY college_name ORDER BY row_ord DESC) = 1),
listing AS (
  SELECT 1 AS source_rank, row_ord, college_name, college_city, enrollment,
         CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS tuition, year_founded
  FROM wiki_rows
  UNION ALL
  SELECT 2, row_ord, college_name, college_city, enrollment, url, tuition, CAST(NULL AS INTEGER)
  FROM last_directory)
"""

COLLEGE_SNAPSHOT_CTES = LISTING_CTES.rstrip() + f""",
alias_best AS (
  SELECT k, place_id FROM (
    SELECT DISTINCT {_KEY.format('alias')} AS k, place_id, match_rank FROM place_aliases
    WHERE place_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY match_rank ASC NULLS LAST, place_id) = 1),
resolved AS (
  SELECT l.*, b.place_id FROM listing l JOIN alias_best b ON {_KEY.format('l.college_name')} = b.k),
merged AS (
  SELECT place_id,
         arg_min(college_city, {MERGE_ORDER}) FILTER (WHERE college_city IS NOT NULL) AS college_city,
         arg_min(enrollment, {MERGE_ORDER}) FILTER (WHERE enrollment IS NOT NULL) AS enrollment,
         arg_min(year_founded, {MERGE_ORDER}) FILTER (WHERE year_founded IS NOT NULL) AS year_founded,
         arg_max(url, {MERGE_ORDER}) FILTER (WHERE url IS NOT NULL) AS url,
         arg_max(tuition, {MERGE_ORDER}) FILTER (WHERE tuition IS NOT NULL) AS tuition
  FROM resolved GROUP BY place_id),
snapshot AS (
  SELECT m.place_id, g.description AS normalize_name,
         coalesce(m.college_city, {third_from_end('g.description')}) AS college_city,
         m.enrollment, m.url, m.tuition, m.year_founded, g.latitude, g.longitude
  FROM merged m LEFT JOIN gazetteer g ON g.place_id = m.place_id)
"""

PAIRS_CTES = """
searched AS (
  SELECT business_id, name, review_count, rating, price, latitude, longitude FROM businesses
  WHERE list_has_any(categories, ['bubbletea', 'coffee', 'tea'])
    AND latitude IS NOT NULL AND longitude IS NOT NULL),
all_pairs AS (
  SELECT s.place_id, b.business_id, b.name, b.review_count, b.rating, b.price, b.latitude, b.longitude,
         2 * 6371008.8 * asin(sqrt(least(1.0,
             pow(sin((radians(b.latitude) - radians(s.latitude)) / 2), 2)
             + cos(radians(s.latitude)) * cos(radians(b.latitude))
               * pow(sin((radians(b.longitude) - radians(s.longitude)) / 2), 2)))) AS distance_m
  FROM snapshot s, searched b
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL),
pairs AS (SELECT * FROM all_pairs WHERE distance_m <= 16093),
top20 AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY round(distance_m, 3), business_id) AS rank
  FROM pairs QUALIFY rank <= 20)
"""

MODEL_CTES = f"""
numbered AS (
  SELECT row_number() OVER (ORDER BY normalize_name ASC NULLS LAST, place_id) AS college_id, * FROM snapshot),
cities AS (
  SELECT row_number() OVER (ORDER BY min(college_id)) AS city_id, college_city AS city_name
  FROM numbered GROUP BY college_city),
colleges AS (
  SELECT n.college_id, n.normalize_name, c.city_id, {_number("replace(n.enrollment, ',', '')")} AS enrollment,
         n.place_id, n.url, {_number("replace(replace(n.tuition, '$', ''), ',', '')")} AS tuition,
         n.year_founded, n.latitude, n.longitude
  FROM numbered n JOIN cities c ON n.college_city IS NOT DISTINCT FROM c.city_name),
shops_known AS (SELECT DISTINCT name AS shop_name, latitude, longitude FROM top20 WHERE name IS NOT NULL),
unknown AS (SELECT count(*) + 1 AS shop_id FROM shops_known),
shops AS (
  SELECT row_number() OVER (ORDER BY shop_name, latitude, longitude) AS shop_id, shop_name, latitude, longitude
  FROM shops_known
  UNION ALL
  SELECT shop_id, NULL, NULL, NULL FROM unknown),
facts AS (
  SELECT c.college_id, coalesce(s.shop_id, (SELECT shop_id FROM unknown)) AS shop_id, t.review_count, t.rating,
         t.latitude, t.longitude, CAST(length(t.price) AS INTEGER) AS price, t.distance_m AS distance_from_college
  FROM colleges c
  LEFT JOIN top20 t ON t.place_id = c.place_id
  LEFT JOIN shops s ON s.shop_name = t.name AND s.latitude = t.latitude AND s.longitude = t.longitude)
"""

ANALYSIS_CTES = """
analysis_rows AS (
  SELECT c.enrollment, c.tuition, c.year_founded, f.review_count, f.rating, f.price,
         CASE WHEN c.enrollment > 5000 AND c.enrollment < 90000 THEN c.enrollment END AS enrollment_trimmed
  FROM colleges c JOIN facts f ON f.college_id = c.college_id),
analyses(analysis, x_column, y_column) AS (VALUES
  ('year_founded_vs_review_count', 'year_founded', 'review_count'),
  ('tuition_vs_price', 'tuition', 'price'),
  ('enrollment_vs_price', 'enrollment', 'price'),
  ('enrollment_trimmed_vs_price', 'enrollment_trimmed', 'price'),
  ('tuition_vs_rating', 'tuition', 'rating'),
  ('enrollment_vs_rating', 'enrollment', 'rating'),
  ('tuition_vs_review_count', 'tuition', 'review_count'),
  ('enrollment_vs_review_count', 'enrollment', 'review_count')),
long AS (
  SELECT 'year_founded_vs_review_count' AS analysis, CAST(year_founded AS DOUBLE) AS x,
         CAST(review_count AS DOUBLE) AS y FROM analysis_rows
  UNION ALL SELECT 'tuition_vs_price', tuition, price FROM analysis_rows
  UNION ALL SELECT 'enrollment_vs_price', enrollment, price FROM analysis_rows
  UNION ALL SELECT 'enrollment_trimmed_vs_price', enrollment_trimmed, price FROM analysis_rows
  UNION ALL SELECT 'tuition_vs_rating', tuition, rating FROM analysis_rows
  UNION ALL SELECT 'enrollment_vs_rating', enrollment, rating FROM analysis_rows
  UNION ALL SELECT 'tuition_vs_review_count', tuition, review_count FROM analysis_rows
  UNION ALL SELECT 'enrollment_vs_review_count', enrollment, review_count FROM analysis_rows),
means AS (
  SELECT analysis, x, avg(y) AS mean_y, count(y) AS n_rows FROM long WHERE x IS NOT NULL GROUP BY analysis, x)
"""


def with_ctes(*parts: str) -> str:
    """One WITH clause from several comma-separated lists of common table expressions."""
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)


_STUDY = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES)

RESOLVE_NAMES_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES) + f"""
SELECT r.source, r.row_ord, r.college_name, b.place_id, g.description AS normalize_name
FROM (SELECT 'wiki' AS source, row_ord, college_name FROM wiki_rows
      UNION ALL SELECT 'directory', row_ord, college_name FROM directory_rows) r
LEFT JOIN alias_best b ON {_KEY.format('r.college_name')} = b.k
LEFT JOIN gazetteer g ON g.place_id = b.place_id
"""

GEOCODE_PLACES_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES) + f"""
SELECT p.place_id, g.latitude, g.longitude
FROM (SELECT DISTINCT b.place_id
      FROM (SELECT college_name FROM wiki_rows UNION ALL SELECT college_name FROM directory_rows) r
      JOIN alias_best b ON {_KEY.format('r.college_name')} = b.k) p
LEFT JOIN gazetteer g ON g.place_id = p.place_id
"""

SURVIVORSHIP_MERGE_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES) + """
SELECT m.place_id, g.description AS normalize_name, m.college_city, m.enrollment, m.url, m.tuition, m.year_founded
FROM merged m LEFT JOIN gazetteer g ON g.place_id = m.place_id
"""

BUILD_COLLEGE_SNAPSHOT_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES) + """
SELECT place_id, normalize_name, college_city, enrollment, url, tuition, year_founded, latitude, longitude
FROM snapshot
"""

RADIUS_JOIN_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES) + """
SELECT place_id, business_id, distance_m FROM pairs
"""

NEARBY_TOP_K_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES) + """
SELECT place_id, CAST(rank AS INTEGER) AS rank, business_id, distance_m FROM top20
"""

SHUFFLE_ROWS_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES) + """
SELECT row_number() OVER (ORDER BY md5('42:' || place_id), place_id) AS position, place_id FROM snapshot
"""

LOAD_CITIES_SQL = _STUDY + """
SELECT city_id, city_name FROM cities
"""

LOAD_COLLEGES_SQL = _STUDY + """
SELECT * FROM colleges
"""

LOAD_SHOPS_SQL = _STUDY + """
SELECT shop_id, shop_name, latitude, longitude FROM shops
"""

LOAD_FACTS_SQL = _STUDY + """
SELECT * FROM facts
"""

FACTS_BY_SHOP_NAME_SQL = _STUDY + """
SELECT c.college_id, coalesce(s.shop_id, (SELECT shop_id FROM unknown)) AS shop_id, t.review_count, t.rating,
       t.latitude, t.longitude, CAST(length(t.price) AS INTEGER) AS price, t.distance_m AS distance_from_college
FROM colleges c
LEFT JOIN top20 t ON t.place_id = c.place_id
LEFT JOIN (SELECT shop_name, max(shop_id) AS shop_id FROM shops WHERE shop_name IS NOT NULL GROUP BY shop_name) s
  ON s.shop_name = t.name
"""

COLLEGES_WITHOUT_SHOPS_SQL = _STUDY + """
SELECT college_id, place_id, normalize_name FROM colleges
WHERE place_id NOT IN (SELECT place_id FROM pairs)
"""

CATCHMENT_DENSITY_SQL = _STUDY + """
SELECT c.college_id, c.place_id, coalesce(p.shops, 0) AS shops,
       coalesce(p.shops, 0) / (pi() * 16.093 * 16.093) AS per_km2
FROM colleges c
LEFT JOIN (SELECT place_id, count(DISTINCT business_id) AS shops FROM pairs GROUP BY place_id) p
  ON p.place_id = c.place_id
"""

DENSITY_GRID_SQL = _STUDY + """
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS shops
FROM shops WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
"""

SHARED_SHOPS_SQL = _STUDY + """
SELECT f.shop_id, s.shop_name, count(DISTINCT f.college_id) AS colleges
FROM facts f JOIN shops s ON s.shop_id = f.shop_id
WHERE s.shop_name IS NOT NULL
GROUP BY f.shop_id, s.shop_name
HAVING count(DISTINCT f.college_id) > 1
"""

STUDY_MAPS_SQL = _STUDY + """
SELECT 'college' AS layer, college_id AS source_id, normalize_name AS label, latitude, longitude,
       CAST(NULL AS DOUBLE) AS radius_m
FROM colleges WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'catchment', college_id, normalize_name, latitude, longitude, 24140.0
FROM colleges WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL
SELECT 'shop', shop_id, shop_name, latitude, longitude, NULL
FROM shops WHERE shop_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

GROUP_MEAN_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, ANALYSIS_CTES) + """
SELECT analysis, x, mean_y, n_rows FROM means
"""

CORRELATIONS_SELECT = """
SELECT a.analysis, a.x_column, a.y_column, coalesce(p.n, 0) AS n, p.r, p.r * p.r AS r_squared
FROM analyses a
LEFT JOIN (
  SELECT analysis, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
  FROM (SELECT analysis, regr_count(mean_y, x) AS n, regr_sxx(mean_y, x) AS sxx, regr_syy(mean_y, x) AS syy,
               regr_sxy(mean_y, x) AS sxy
        FROM means GROUP BY analysis)) p ON p.analysis = a.analysis
"""

STUDY_CORRELATIONS_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, ANALYSIS_CTES) + CORRELATIONS_SELECT

LINEAR_FIT_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, ANALYSIS_CTES) + """
SELECT 'enrollment_trimmed' AS x_column, 'price' AS y_column, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r_squared
FROM (SELECT regr_count(mean_y, x) AS n, regr_sxx(mean_y, x) AS sxx, regr_syy(mean_y, x) AS syy,
             regr_sxy(mean_y, x) AS sxy, avg(x) AS mx, avg(mean_y) AS my
      FROM means WHERE analysis = 'enrollment_trimmed_vs_price' AND mean_y IS NOT NULL)
"""

SHOP_SNAPSHOT_SQL = _STUDY + """
SELECT s.place_id, s.normalize_name,
       coalesce(list(t.name ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), []) AS store_name,
       coalesce(list(t.review_count ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), []) AS review_count,
       coalesce(list(t.rating ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), []) AS rating,
       coalesce(list(t.latitude ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), []) AS latitude,
       coalesce(list(t.longitude ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), []) AS longitude,
       coalesce(list(t.price ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), []) AS price,
       coalesce(list(t.distance_m ORDER BY t.rank) FILTER (WHERE t.place_id IS NOT NULL), [])
         AS distance_from_college
FROM snapshot s LEFT JOIN top20 t ON t.place_id = s.place_id
GROUP BY s.place_id, s.normalize_name
"""

FLATTEN_SHOP_SNAPSHOT_SQL = _STUDY + """
SELECT s.place_id, CAST(t.rank AS INTEGER) AS position, t.name AS store_name, t.review_count, t.rating,
       t.latitude, t.longitude, t.price, t.distance_m AS distance_from_college
FROM snapshot s LEFT JOIN top20 t ON t.place_id = s.place_id
"""

WIDE_CTE = """
wide AS (
  SELECT c.normalize_name, ci.city_name, s.shop_name, c.enrollment, c.tuition, c.year_founded, f.review_count,
         f.rating, f.price, f.distance_from_college
  FROM facts f JOIN colleges c ON c.college_id = f.college_id JOIN cities ci ON ci.city_id = c.city_id
  JOIN shops s ON s.shop_id = f.shop_id)
"""

STUDY_WIDE_TABLE_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, WIDE_CTE) + """
SELECT * FROM wide
"""

# The wide table's numeric columns, in pair-plot order.
_WIDE_NUMERIC = ["enrollment", "tuition", "year_founded", "review_count", "rating", "price", "distance_from_college"]
_PAIRS = [(a, b) for i, a in enumerate(_WIDE_NUMERIC) for b in _WIDE_NUMERIC[i + 1:]]

STUDY_PAIR_PLOT_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, WIDE_CTE) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS x_column, '{b}' AS y_column, n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM (SELECT regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS n,
             regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxx,
             regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS syy,
             regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS sxy FROM wide)""" for a, b in _PAIRS)

COLUMN_HISTOGRAMS_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, WIDE_CTE) + """,
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM wide WHERE {c} IS NOT NULL" for c in _WIDE_NUMERIC) + """),
bounds AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name),
binned AS (
  SELECT l.column_name,
         CASE WHEN b.hi > b.lo THEN least(10, 1 + CAST(floor(10 * (l.v - b.lo) / (b.hi - b.lo)) AS INTEGER))
              ELSE 1 END AS bin
  FROM long l JOIN bounds b ON b.column_name = l.column_name),
bins AS (
  SELECT column_name, lo, hi, CAST(unnest(CASE WHEN hi > lo THEN range(1, 11) ELSE [1] END) AS INTEGER) AS bin
  FROM bounds)
SELECT b.column_name, b.bin,
       CASE WHEN b.hi > b.lo THEN b.lo + (b.bin - 1) * (b.hi - b.lo) / 10 ELSE b.lo END AS lower,
       CASE WHEN b.hi > b.lo THEN b.lo + b.bin * (b.hi - b.lo) / 10 ELSE b.hi END AS upper,
       (SELECT count(*) FROM binned x WHERE x.column_name = b.column_name AND x.bin = b.bin) AS count
FROM bins b
"""

DISTANCE_REVIEW_ROWS_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, WIDE_CTE) + """
SELECT row_number() OVER (ORDER BY normalize_name, distance_from_college, review_count) AS position,
       normalize_name, distance_from_college, review_count
FROM wide
WHERE normalize_name IS NOT NULL AND review_count IS NOT NULL AND distance_from_college IS NOT NULL
"""

CHART_SERIES_SQL = with_ctes(COLLEGE_SNAPSHOT_CTES, PAIRS_CTES, MODEL_CTES, ANALYSIS_CTES) + """,
series(series, analysis, x_lo, x_hi, y_lo, y_hi) AS (VALUES
  ('year_founded_vs_review_count', 'year_founded_vs_review_count', NULL, NULL, NULL, NULL),
  ('tuition_vs_price', 'tuition_vs_price', NULL, NULL, NULL, NULL),
  ('enrollment_vs_price', 'enrollment_vs_price', 0, 46000, 1, 2),
  ('enrollment_vs_price_small', 'enrollment_vs_price', 0, 5000, 1, 2),
  ('tuition_vs_rating', 'tuition_vs_rating', NULL, NULL, NULL, NULL),
  ('enrollment_vs_rating', 'enrollment_vs_rating', 0, 6000, NULL, NULL),
  ('tuition_vs_review_count', 'tuition_vs_review_count', 0, NULL, NULL, NULL),
  ('enrollment_vs_review_count', 'enrollment_vs_review_count', 0, NULL, NULL, NULL))
SELECT s.series, m.x, m.mean_y AS y,
       (s.x_lo IS NULL OR m.x >= s.x_lo) AND (s.x_hi IS NULL OR m.x <= s.x_hi)
       AND (s.y_lo IS NULL OR m.mean_y >= s.y_lo) AND (s.y_hi IS NULL OR m.mean_y <= s.y_hi) AS in_view
FROM series s JOIN means m ON m.analysis = s.analysis
WHERE m.mean_y IS NOT NULL
"""
