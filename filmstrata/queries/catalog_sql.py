"""DuckDB reference SQL for the catalog queries."""

from filmstrata.queries.sql_fragments import CATALOG_COLUMNS, GOLD, normalize_text

_ORDER_BY_ALL_COLUMNS = ", ".join(f"{name} NULLS LAST" for name in CATALOG_COLUMNS)
_NULL_COUNT = " + ".join(f"({name} IS NULL)::INTEGER" for name in CATALOG_COLUMNS)
_UNNEST_GENRES = "unnest(list_distinct([genre_1, genre_2, genre_3]))"

PREVIEW_TITLES = f"""
SELECT (row_number() OVER (ORDER BY {_ORDER_BY_ALL_COLUMNS}))::INTEGER AS row_no, *
FROM catalog_titles QUALIFY row_no <= 5
"""

GOLD_KEEP_ALL_TITLES = """
SELECT titles.*, averagerating, numvotes, ratings.tconst IS NOT NULL AS has_rating
FROM catalog_titles titles LEFT JOIN catalog_ratings ratings ON titles.tconst = ratings.tconst
"""

GOLD_ONE_ROW_PER_TITLE = f"""
WITH titles AS (
    SELECT * FROM catalog_titles
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY {_NULL_COUNT}, {_ORDER_BY_ALL_COLUMNS}) = 1
), ratings AS (
    SELECT *
    FROM (SELECT tconst, if(isfinite(averagerating), averagerating, NULL) AS averagerating, numvotes
          FROM catalog_ratings)
    QUALIFY row_number() OVER (
        PARTITION BY tconst ORDER BY numvotes DESC NULLS LAST, averagerating DESC NULLS LAST) = 1
)
SELECT * FROM titles JOIN ratings USING (tconst)
"""

GENRE_RATING_SUMMARY = f"""
SELECT genre, count(*) AS gold_rows, avg(averagerating) AS mean_rating,
       coalesce(sum(numvotes) FILTER (numvotes > 0), 0)::BIGINT AS total_votes,
       sum(averagerating * numvotes) FILTER (numvotes > 0) / total_votes AS weighted_rating
FROM (SELECT {_UNNEST_GENRES} AS genre, averagerating, numvotes FROM {GOLD})
WHERE genre <> '' AND isfinite(averagerating)
GROUP BY genre
"""

RATING_COVERAGE = """
SELECT titletype, try_cast(floor(startyear / 10) * 10 AS INTEGER) AS decade, count(*) AS title_rows,
       count(*) FILTER (tconst IN (SELECT tconst FROM catalog_ratings)) AS rated_rows,
       rated_rows / title_rows AS rated_share
FROM catalog_titles GROUP BY titletype, decade
"""

YEARLY_RATING_TREND = f"""
SELECT titletype, startyear, count(*) AS gold_rows,
       sum(coalesce(numvotes, 0))::BIGINT AS total_votes, avg(averagerating) AS mean_rating,
       any_value(moving) AS five_year_rating
FROM (SELECT *, avg(averagerating) OVER (PARTITION BY titletype ORDER BY startyear::BIGINT
                                         RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving
      FROM {GOLD} WHERE startyear IS NOT NULL AND isfinite(averagerating))
GROUP BY titletype, startyear
"""

TOP_TITLES_PER_GENRE = f"""
WITH best AS (
    SELECT * FROM {GOLD} WHERE numvotes >= 100 AND isfinite(averagerating) AND genre_1 <> ''
    QUALIFY row_number() OVER (PARTITION BY genre_1, tconst
        ORDER BY averagerating DESC, numvotes DESC, primarytitle NULLS LAST) = 1
)
SELECT genre_1,
       (row_number() OVER (PARTITION BY genre_1
           ORDER BY averagerating DESC, numvotes DESC, tconst))::INTEGER AS place,
       tconst, primarytitle, averagerating, numvotes
FROM best QUALIFY place <= 10
"""

WEIGHTED_RATING_CHART = f"""
WITH rated AS (
    SELECT * FROM {GOLD} WHERE numvotes > 0 AND isfinite(averagerating)
    QUALIFY row_number() OVER (PARTITION BY titletype, tconst
        ORDER BY numvotes DESC, averagerating DESC, primarytitle NULLS LAST) = 1
), weighted AS (
    SELECT *, (averagerating * numvotes + avg(averagerating) OVER (PARTITION BY titletype) * 1000)
              / (numvotes::DOUBLE + 1000) AS weighted_rating
    FROM rated
)
SELECT titletype,
       (row_number() OVER (PARTITION BY titletype
           ORDER BY weighted_rating DESC, tconst))::INTEGER AS place,
       tconst, primarytitle, averagerating, numvotes, weighted_rating
FROM weighted QUALIFY place <= 50
"""

GENRE_PAIRS = f"""
WITH listed AS (
    SELECT tconst, genre, count(*) OVER (PARTITION BY genre) AS titles
    FROM (SELECT DISTINCT tconst, {_UNNEST_GENRES} AS genre FROM catalog_titles)
    WHERE tconst IS NOT NULL AND genre <> ''
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles_both,
       a.titles AS titles_a, b.titles AS titles_b,
       count(*) * (SELECT count(DISTINCT tconst) FROM listed) / (a.titles * b.titles) AS lift
FROM listed a JOIN listed b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.titles, b.titles
"""

SAME_WORK_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT tconst, titletype, startyear,
           {normalize_text("unnest([primarytitle, originaltitle])")} AS name
    FROM catalog_titles
), links AS (
    SELECT DISTINCT a.tconst AS a, b.tconst AS b
    FROM named a JOIN named b USING (titletype, startyear, name)
    WHERE name <> '' AND a.tconst <> b.tconst
), reached AS (
    SELECT a AS tconst, a AS other FROM links
    UNION
    SELECT tconst, b FROM reached JOIN links ON other = a
)
SELECT tconst, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY tconst
"""
