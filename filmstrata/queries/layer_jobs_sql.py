"""DuckDB reference SQL for the layer jobs."""

from filmstrata.queries import charts_sql
from filmstrata.queries.sql_fragments import (
    CLEAN_RATING,
    CLEAN_TITLE,
    GOLD,
    SPLIT_GENRES,
    TITLE_FIELDS,
    select_fields_by_header,
    select_fields_by_position,
)

BRONZE_TO_GOLD = f"""
SELECT {TITLE_FIELDS}, {SPLIT_GENRES}, averagerating, numvotes
FROM (SELECT DISTINCT {CLEAN_TITLE} FROM {select_fields_by_position("titles")}) titles
JOIN (SELECT DISTINCT {CLEAN_RATING} FROM {select_fields_by_position("ratings")}) ratings USING (tconst)
"""

_EARLIER_GOLD, _LATER_GOLD = (
    f"""SELECT * FROM (SELECT DISTINCT {CLEAN_TITLE} FROM {select_fields_by_header(table, "titles")}) t
        JOIN (SELECT DISTINCT {CLEAN_RATING} FROM {select_fields_by_header(table, "ratings")}) r
        USING (tconst)"""
    for table in ("bronze_lines", "bronze_lines_later")
)

RELOAD_FULL_DUMP = f"""
WITH earlier AS ({_EARLIER_GOLD}), later AS ({_LATER_GOLD})
SELECT *, 'kept' AS change FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

BRONZE_TO_SILVER = f"""
SELECT {TITLE_FIELDS}, {SPLIT_GENRES} FROM (SELECT DISTINCT {CLEAN_TITLE} FROM bronze_titles)
"""

BRONZE_TO_SILVER_RATINGS = f"SELECT DISTINCT {CLEAN_RATING} FROM bronze_ratings"

SILVER_TO_GOLD = f"SELECT * FROM {GOLD}"

GOLD_FIGURE_DATA = f"""
SELECT 'histogram' AS figure, bin_no::VARCHAR AS label, 'count' AS stat,
       rating_count::DOUBLE AS amount
FROM ({charts_sql.RATING_HISTOGRAM})
UNION ALL
SELECT 'density', point_no::VARCHAR, 'density', density FROM ({charts_sql.RATING_DENSITY_CURVE})
UNION ALL
SELECT 'genres', genre_1, 'count', count(*) FROM catalog_titles GROUP BY genre_1
UNION ALL
SELECT 'types', titletype, 'count', count(*) FROM catalog_titles GROUP BY titletype
UNION ALL
SELECT 'correlation', column_x, column_y, r FROM ({charts_sql.GOLD_CORRELATION_MATRIX})
UNION ALL
SELECT 'boxplot', column_name,
       unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high']),
       unnest([q1, median, q3, whisker_low, whisker_high])
FROM ({charts_sql.YEAR_BOXPLOT})
"""

SILVER_DOCUMENT_EXPORT = """
SELECT 'titles' AS collection_name, * FROM catalog_titles
UNION ALL BY NAME
SELECT 'ratings' AS collection_name, * FROM catalog_ratings
"""

SILVER_CSV_ROUNDTRIP = "SELECT * FROM catalog_titles"
