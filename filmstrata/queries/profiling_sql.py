"""DuckDB reference SQL for the profiling queries."""

from filmstrata.queries.sql_fragments import (
    CATALOG_COLUMNS,
    CLEAN_RATING,
    CLEAN_TITLE,
    GOLD,
    MEASURES,
    NUMBER_PATTERN,
    RAW_COLUMNS,
    SCIENTIFIC_PATTERN,
    TITLE_INTEGER_COLUMNS,
    double,
    clean_integer,
    text,
    union_all,
)

_BRONZE_COLUMNS = [
    (f"bronze_{dataset}", name, position)
    for dataset, columns in RAW_COLUMNS.items()
    for position, name in enumerate(columns, start=1)
]
_CLEAN_PROJECTIONS = {"bronze_titles": CLEAN_TITLE, "bronze_ratings": CLEAN_RATING}
_CATALOG_FIELDS = {
    "catalog_titles": CATALOG_COLUMNS[1:],
    "catalog_ratings": RAW_COLUMNS["ratings"][1:],
}
_NUMERIC_FIELDS = {
    "bronze_titles": TITLE_INTEGER_COLUMNS,
    "bronze_ratings": RAW_COLUMNS["ratings"][1:],
    "rating_feed": RAW_COLUMNS["ratings"][1:],
}


def _narrowest_type(column: str) -> str:
    def all_castable_to(sql_type: str) -> str:
        return (
            f"bool_and(regexp_full_match({column}, '[+-]?[0-9]+'))"
            f" AND count(try_cast({column} AS {sql_type})) = count({column})"
        )

    return f"""CASE WHEN {all_castable_to("INTEGER")} THEN 'int'
                    WHEN {all_castable_to("BIGINT")} THEN 'bigint'
                    WHEN bool_and(regexp_full_match({column}, '{SCIENTIFIC_PATTERN}')) THEN 'double'
                    ELSE 'string' END"""


def _list_differing_columns(columns: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in columns
    )


INFER_BRONZE_SCHEMA = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no,
               {_narrowest_type("filled")} AS inferred_type,
               {_narrowest_type("known")} AS type_without_unknown
        FROM (SELECT nullif({name}, '') AS filled, {text(name)} AS known FROM {table})"""
    for table, name, position in _BRONZE_COLUMNS
)

SILVER_SCHEMA_REPORT = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no,
               CASE typeof(min({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    WHEN 'DOUBLE' THEN 'double' END AS data_type, true AS nullable,
               count(*) AS total_rows, count(*) - count({name}) AS null_count
        FROM {table}"""
    for table, columns in _CATALOG_FIELDS.items()
    for position, name in enumerate(["tconst", *columns], start=1)
)

DESCRIBE_BRONZE = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(raw) AS value_count,
               avg(number) FILTER (isfinite(number)) AS mean,
               stddev_samp(number) FILTER (isfinite(number)) AS std_dev,
               min(raw) AS min_text, max(raw) AS max_text
        FROM (SELECT nullif({name}, '') AS raw, {double(name, SCIENTIFIC_PATTERN)} AS number
              FROM {table})"""
    for table, name, _ in _BRONZE_COLUMNS
)

DESCRIBE_GOLD = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean,
               stddev_samp({name}) AS std_dev,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
        FROM {GOLD} WHERE isfinite({name}::DOUBLE)""" for name in MEASURES
)

KEY_UNIQUENESS = union_all(f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
               count(DISTINCT nullif(tconst, '')) AS distinct_keys,
               total_rows = distinct_keys AS is_unique
        FROM {table}""" for table in _CLEAN_PROJECTIONS)

NULL_COUNTS_BEFORE_AFTER = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
               count(*) FILTER (coalesce({name}, '') = '') AS nulls_before,
               (SELECT count(*) - count({name}) FROM (SELECT {_CLEAN_PROJECTIONS[table]} FROM {table}))
                   AS nulls_after
        FROM {table}""" for table, name, _ in _BRONZE_COLUMNS
)

DUPLICATE_REPORT = union_all(
    f"""SELECT '{table}' AS table_name, *, rows_before - rows_after AS rows_removed,
               rows_before > rows_after AS has_duplicates
        FROM (SELECT (SELECT count(*) FROM {table}) AS rows_before, count(*) AS rows_after
              FROM (SELECT DISTINCT {projection} FROM {table}))"""
    for table, projection in _CLEAN_PROJECTIONS.items()
)

GENRE_LIST_LENGTHS = union_all(
    f"""SELECT '{table}' AS table_name, list_length, count(*) AS row_count,
               max(list_length) OVER () AS max_length
        FROM (SELECT coalesce(len(string_split({text("genres")}, ',')), 0)::INTEGER AS list_length
              FROM {table})
        GROUP BY list_length""" for table in ("bronze_titles", "title_feed")
)

CAST_LOSSES = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS raw_value,
               CASE WHEN NOT regexp_full_match(trim({name}, ' '), '{NUMBER_PATTERN}') THEN 'not_a_number'
                    WHEN '{name}' = 'averagerating' THEN NULL
                    WHEN {clean_integer(name)} IS NULL THEN 'overflow'
                    WHEN trim(split_part({name}, '.', 2), '0 ') <> '' THEN 'fraction' END AS loss,
               count(*) AS row_count
        FROM {table} WHERE {text(name)} IS NOT NULL AND loss IS NOT NULL GROUP BY ALL"""
    for table, columns in _NUMERIC_FIELDS.items()
    for name in columns
)

JOIN_RETENTION = f"""
SELECT *, gold_rows - (title_rows - unmatched_title_rows) AS extra_rows,
       gold_rows / nullif(title_rows, 0) AS retention
FROM (SELECT
    (SELECT count(*) FROM catalog_titles) AS title_rows,
    (SELECT count(*) FROM catalog_ratings) AS rating_rows,
    (SELECT count(*) FROM {GOLD}) AS gold_rows,
    (SELECT count(*) FROM catalog_titles ANTI JOIN catalog_ratings USING (tconst))
        AS unmatched_title_rows,
    (SELECT count(*) FROM catalog_ratings ANTI JOIN catalog_titles USING (tconst))
        AS unmatched_rating_rows)
"""

CONFLICTING_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, tconst, count(*) AS row_count,
               count(DISTINCT ({", ".join(columns)})) AS versions,
               concat_ws(',', {_list_differing_columns(columns)}) AS differing_columns
        FROM {table} WHERE tconst IS NOT NULL GROUP BY tconst HAVING versions > 1"""
    for table, columns in _CATALOG_FIELDS.items()
)

UNMATCHED_KEYS = """
SELECT 'catalog_titles' AS table_name, tconst, count(*) AS row_count
FROM catalog_titles ANTI JOIN catalog_ratings USING (tconst) GROUP BY tconst
UNION ALL
SELECT 'catalog_ratings', tconst, count(*)
FROM catalog_ratings ANTI JOIN catalog_titles USING (tconst) GROUP BY tconst
"""
