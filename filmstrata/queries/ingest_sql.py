"""DuckDB reference SQL for the ingest queries."""

from filmstrata.queries.sql_fragments import (
    CLEAN_RATING,
    CLEAN_TITLE,
    IS_RECORD,
    RAW_COLUMNS,
    select_fields_by_header,
    clean_integer,
    select_fields_by_position,
    text,
    union_all,
)

SCAN_TITLES_TSV = f"SELECT * FROM {select_fields_by_position('titles')}"

SCAN_RATINGS_TSV_TYPED = (
    f"SELECT {CLEAN_RATING} FROM {select_fields_by_position('ratings')}"
)

SCAN_DUMP_BY_HEADER = union_all(
    f"SELECT '{dataset}' AS dataset, * FROM {select_fields_by_header('bronze_lines_later', dataset)}"
    for dataset in RAW_COLUMNS
)

_REPAIRED_FIELDS = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(RAW_COLUMNS["titles"], 1)
)

REPAIR_SHIFTED_TITLES = f"""
SELECT {_REPAIRED_FIELDS}, status, lost_column FROM (
    SELECT [{", ".join(RAW_COLUMNS["titles"])}] AS raw,
           CASE WHEN regexp_full_match(originaltitle, ' *[01]([.]0*)? *')
                     AND regexp_full_match(isadult, ' *[01]([.]0*)? *') IS NOT TRUE
                THEN 'originaltitle'
                WHEN regexp_full_match(isadult, ' *[0-9]{{4}} *') THEN 'isadult' END AS lost_column,
           CASE WHEN lost_column IS NOT NULL AND coalesce(genres, '') = '' THEN 'repaired'
                WHEN lost_column IS NOT NULL OR regexp_matches(runtimeminutes, '^[A-Za-z]')
                THEN 'suspect' ELSE 'intact' END AS status,
           CASE WHEN status <> 'repaired' THEN raw
                WHEN lost_column = 'isadult' THEN raw[:4] || [NULL] || raw[5:8]
                ELSE raw[:3] || [NULL] || raw[4:8] END AS fields
    FROM bronze_titles)
"""

QUARANTINE_BAD_LINES = f"""
WITH records AS (
    SELECT *, string_split(raw_line, chr(9)) AS fields,
           CASE dataset WHEN 'titles' THEN fields[5:8] ELSE fields[2:3] END AS numbers
    FROM bronze_lines
    WHERE dataset IN ('titles', 'ratings') AND {IS_RECORD}
)
SELECT line_id, file_name, dataset, line_no, raw_line,
       CASE WHEN len(fields) <> if(dataset = 'titles', 9, 3) THEN 'field_count'
            WHEN {text("fields[1]")} IS NULL THEN 'missing_key'
            WHEN len([n FOR n IN numbers
                      IF {text("n")} IS NOT NULL AND {clean_integer("n")} IS NULL]) > 0 THEN 'bad_number'
       END AS reason
FROM records
WHERE reason IS NOT NULL
"""

CLEAN_TITLE_FEED = f"SELECT change_id, {CLEAN_TITLE} FROM title_feed"

DEDUP_RATING_FEED = """
SELECT *, count(*) OVER same_content AS copies
FROM rating_feed
WINDOW same_content AS (PARTITION BY published_at, tconst, averagerating, numvotes)
QUALIFY row_number() OVER (same_content ORDER BY received_at, update_id) = 1
"""

TITLE_GENRE_BRIDGE = f"""
SELECT DISTINCT tconst, generate_subscripts(entries, 1)::INTEGER AS genre_no,
       unnest(entries) AS genre
FROM (SELECT tconst, string_split({text("genres")}, ',') AS entries FROM bronze_titles)
WHERE {text("tconst")} IS NOT NULL
"""

VALIDATE_SILVER_TITLES = """
SELECT *, concat_ws(',',
    CASE WHEN coalesce(tconst, '') = '' THEN 'missing_key' END,
    CASE WHEN tconst <> '' AND count(*) OVER (PARTITION BY tconst) > 1 THEN 'repeated_key' END,
    CASE WHEN isadult NOT IN (0, 1) THEN 'bad_adult_flag' END,
    CASE WHEN endyear < startyear THEN 'ends_before_start' END,
    CASE WHEN runtimeminutes <= 0 THEN 'bad_runtime' END) AS reasons
FROM catalog_titles
QUALIFY reasons <> ''
"""
