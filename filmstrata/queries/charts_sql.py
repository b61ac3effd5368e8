"""DuckDB reference SQL for the chart queries."""

from itertools import combinations, product

from filmstrata.queries.sql_fragments import GOLD, MEASURES, union_all


def _ranked_counts(column: str) -> str:
    return f"""SELECT {column}, count(*) AS title_count,
                      (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS count_rank
               FROM catalog_titles GROUP BY {column}"""


def _bins(scores_sql: str) -> str:
    """Build SQL for a 20-bin histogram of ``averagerating`` per ``label``."""
    return f"""
    WITH scores AS (SELECT label, averagerating AS x FROM ({scores_sql}) WHERE isfinite(averagerating)),
    span AS (SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                    max(x) + if(min(x) = max(x), 0.5, 0) AS hi FROM scores),
    bins AS (SELECT i::INTEGER AS bin_no, lo + i * ((hi - lo) / 20) AS bin_start,
                    if(i = 19, hi, lo + (i + 1) * ((hi - lo) / 20)) AS bin_end
             FROM (SELECT *, unnest(range(20)) AS i FROM span))
    SELECT label, bin_no, bin_start, bin_end, count(*) AS label_rows,
           count(*) FILTER (x >= bin_start AND (x < bin_end OR bin_no = 19)) AS rating_count
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin_no FROM scores) JOIN bins USING (bin_no)
    GROUP BY ALL"""


def density(values_sql: str) -> str:
    """Build SQL for a 200-point kernel density estimate of ``x``, which must be finite."""
    return f"""
    WITH spread AS (
        SELECT x, count(*) OVER () AS n, min(x) OVER () AS lo, max(x) OVER () AS hi,
               stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS h
        FROM ({values_sql}))
    SELECT i::INTEGER AS point_no, any_value(place) AS place,
           sum(exp(-pow((place - x) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS density,
           any_value(n * (hi - lo) / 20) AS histogram_area
    FROM (SELECT *, lo + i * ((hi - lo) / 199) AS place
          FROM (SELECT *, unnest(range(200)) AS i FROM spread WHERE lo < hi))
    GROUP BY i"""


def _with_boxplot_bounds(group_expr: str, column: str) -> str:
    """Build a subquery of titles with non-null ``column`` as ``x``, plus group quartiles and fences."""
    return f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median,
                 quantile_cont(x, 0.75) OVER box AS q3
          FROM (SELECT tconst, primarytitle, {group_expr} AS label, {column}::DOUBLE AS x
                FROM catalog_titles WHERE {column} IS NOT NULL)
          WINDOW box AS (PARTITION BY label)))"""


_BOX_STATS = """
    count(*) AS value_count, max(q1) AS q1, max(median) AS median, max(q3) AS q3,
    least(min(x) FILTER (x >= low), max(q1)) AS whisker_low,
    greatest(max(x) FILTER (x <= high), max(q3)) AS whisker_high,
    count(*) FILTER (x < low OR x > high) AS outlier_count"""


def _pair(x: str, y: str) -> str:
    """Build a gold subquery of ``titletype``, ``x`` and ``y``, nulling the pair unless both are finite."""
    both_finite = f"isfinite({x}::DOUBLE) AND isfinite({y}::DOUBLE)"
    return f"""(SELECT titletype, CASE WHEN {both_finite} THEN {x} END AS x,
                       CASE WHEN {both_finite} THEN {y} END AS y FROM {GOLD})"""


_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

TITLES_BY_FIRST_GENRE = _ranked_counts("genre_1")

TITLES_BY_TYPE = _ranked_counts("titletype")

TYPE_GENRE_TOTALS = """
SELECT ['cell', 'type', 'genre', 'total'][grouping(titletype, genre_1) + 1] AS grain,
       titletype, genre_1, count(*) AS title_count,
       count(*) / (SELECT count(*) FROM catalog_titles) AS title_share
FROM catalog_titles GROUP BY CUBE (titletype, genre_1) HAVING count(*) > 0
"""

RATING_HISTOGRAM = f"""
SELECT bin_no, bin_start, bin_end, rating_count
FROM ({_bins("SELECT 'all' AS label, averagerating FROM catalog_ratings")})
"""

RATING_HISTOGRAM_BY_TYPE = f"""
SELECT label AS titletype, bin_no, bin_start, rating_count, rating_count / label_rows AS type_share
FROM ({_bins(f"SELECT titletype AS label, averagerating FROM {GOLD}")})
"""

RATING_DENSITY_CURVE = f"""
SELECT point_no, place AS rating, density, density * histogram_area AS scaled_count
FROM ({density("SELECT averagerating AS x FROM catalog_ratings WHERE isfinite(averagerating)")})
"""

GOLD_CORRELATION_MATRIX = union_all(
    f"""SELECT '{x}' AS column_x, '{y}' AS column_y, count(x) AS pair_count, {_PEARSON} AS r
        FROM {_pair(x, y)}"""
    for x, y in product(MEASURES, repeat=2)
)

CORRELATION_BY_TYPE = union_all(
    f"""SELECT titletype, '{x}' AS column_x, '{y}' AS column_y, count(x) AS pair_count,
               {_PEARSON} AS r
        FROM {_pair(x, y)} GROUP BY titletype""" for x, y in combinations(MEASURES, 2)
)

GOLD_RANK_CORRELATION = union_all(
    f"""SELECT '{x}' AS column_x, '{y}' AS column_y, count(x) AS pair_count, {_PEARSON} AS rho
        FROM (SELECT (rank() OVER (ORDER BY x) + count(*) OVER (ORDER BY x)) / 2 AS x,
                     (rank() OVER (ORDER BY y) + count(*) OVER (ORDER BY y)) / 2 AS y
              FROM {_pair(x, y)} WHERE x IS NOT NULL)"""
    for x, y in combinations(MEASURES, 2)
)

YEAR_BOXPLOT = union_all(
    f"SELECT '{name}' AS column_name, {_BOX_STATS} FROM {_with_boxplot_bounds('0', name)}"
    for name in ("startyear", "endyear")
)

YEAR_OUTLIERS = union_all(
    f"""SELECT '{name}' AS column_name, tconst, primarytitle, x::INTEGER AS year_value,
               if(x < low, 'low', 'high') AS side
        FROM {_with_boxplot_bounds("0", name)} WHERE x < low OR x > high"""
    for name in ("startyear", "endyear")
)

RUNTIME_BOXPLOT_BY_TYPE = f"""
SELECT label AS titletype, {_BOX_STATS} FROM {_with_boxplot_bounds("titletype", "runtimeminutes")} GROUP BY label
"""

TRIM_RUNTIME_OUTLIERS = """
WITH RECURSIVE trimmed AS (
    SELECT titletype, 0 AS passes, count(*) AS all_values, list(runtimeminutes) AS kept
    FROM catalog_titles WHERE runtimeminutes IS NOT NULL GROUP BY titletype
    UNION ALL
    SELECT titletype, passes + 1, all_values, inside
    FROM (SELECT *, [x FOR x IN kept
                     IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
          FROM (SELECT *, list_aggregate(kept::DOUBLE[], 'quantile_cont', 0.25) AS q1,
                          list_aggregate(kept::DOUBLE[], 'quantile_cont', 0.75) AS q3 FROM trimmed))
    WHERE len(inside) < len(kept)
)
SELECT titletype, passes AS rounds, len(kept) AS kept_count,
       all_values - len(kept) AS removed_count,
       list_min(kept) AS min_kept, list_max(kept) AS max_kept
FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY titletype)
"""
