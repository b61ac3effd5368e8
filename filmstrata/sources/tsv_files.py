"""Read the delimited files of a dump, tab-separated by default.

The format has no quoting or escaping. A CSV parser would treat the rest of the line after an
unmatched quote as one field, so the files are read as lines and split. They stay splittable.

Each file's first line is its header. Only that line is fetched before the job runs; files that
share a header are then read in a single scan, with their field positions as literals.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from filmstrata.functions.lists import split_list
from filmstrata.functions.names import named
from filmstrata.functions.parsing import TYPE_WIDENING_ORDER, known, empty_to_null
from filmstrata.functions.text import equals_ignore_case, lower_ascii
from filmstrata.operators.cleaning import clean_columns
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.profile import infer_narrowest_type
from filmstrata.operators.reshape import union_all
from filmstrata.sources import filesystem
from filmstrata.sources.csv_files import read_csv, write_csv

TAB = "\t"

# How columns are resolved: by each file's header, by header with CSV quoting, or by position.
LAYOUTS = ("header", "quoted", "positional")

_HEADER_BATCH_SIZE = 32
_LINES_PER_FILE = 1_000_000

# Column holding the header a line matches, if any. The line feed prevents field name collisions.
_COPY_OF = "copy_of\n"


class HeaderError(ValueError):
    """Raised when a file's header is missing or lacks required columns."""


@dataclass(frozen=True)
class DumpFormat:
    """File format options for a dump.

    Header-based layouts accept fields in any order and case, and LF or CRLF line endings. A column
    missing from the header is an error, or is read as null if ``allow_missing`` is set.
    The positional layout assumes the declared order and treats a carriage return as data.
    """

    separator: str = TAB
    layout: str = "header"
    allow_missing: bool = False

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the columns of ``schema`` as raw strings. The first column is the key."""
        if self.layout == "positional":
            return read_tsv(spark, path, schema, self.separator)
        read = self._read_quoted if self.layout == "quoted" else self._read_plain
        dfs = [
            read(spark, *group, schema.names)
            for group in _group_files_by_header(spark, path).items()
        ]
        return union_all(dfs or [_empty_dataframe(spark, schema.names)])

    def _read_plain(
        self, spark: SparkSession, header: str, files: list[str], names: Sequence[str]
    ) -> DataFrame:
        positions = self._places(
            header.removesuffix("\r").split(self.separator), names, files[0]
        )
        lines, key = _read_lines(spark, files), names[0]
        if positions[key] is None:
            return _fields(
                _drop_header_lines(lines, header, len(files)), positions, self.separator
            )
        # Concatenated files also contain header rows mid-file.
        is_header = equals_ignore_case(named(key), key).eqNullSafe(True)
        return _fields(lines, positions, self.separator).filter(~is_header)

    def _read_quoted(
        self, spark: SparkSession, header: str, files: list[str], names: Sequence[str]
    ) -> DataFrame:
        (header_names,) = csv.reader([header], delimiter=self.separator)
        positions = self._places(header_names, names, files[0])
        raw_schema = StructType(
            [StructField(str(i), StringType()) for i in range(len(header_names))]
        )
        options = {
            "sep": self.separator,
            "lineSep": "\r\n" if header.endswith("\r") else "\n",
        }
        raw_df = read_csv(
            spark, _escape_paths(files), raw_schema, enforceSchema="true", **options
        )
        return raw_df.select(_select_fields(F.array(*raw_schema.names), positions))

    def _places(
        self, header_names: list[str], names: Sequence[str], file: str
    ) -> dict[str, int | None]:
        positions = _find_column_positions(header_names, names)
        missing = [name for name, position in positions.items() if position is None]
        if missing and not self.allow_missing:
            raise HeaderError(
                f"the header of {file} does not name {', '.join(missing)}"
            )
        return positions


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def holds_record(line: Column, first_column: str, separator: str = TAB) -> Column:
    """Return false for blank lines and headers, including those inside concatenated files."""
    return ~is_blank(line) & (F.substring_index(line, separator, 1) != first_column)


def split_lines(
    lines: DataFrame, column: str, names: Sequence[str], separator: str = TAB
) -> DataFrame:
    """Split records into string columns. Empty and missing fields are null; extras are dropped."""
    line = F.col(column)
    records = lines.filter(holds_record(line, names[0], separator))
    return records.select(split_list(line, separator).alias("fields")).select(
        *[empty_to_null(F.get("fields", i)).alias(name) for i, name in enumerate(names)]
    )


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = TAB,
    line_sep: str = "\n",
) -> DataFrame:
    """Read the columns of ``schema`` by position as raw strings, ignoring the header."""
    return split_lines(
        spark.read.text(path, lineSep=line_sep), "value", schema.names, separator
    )


def read_tsv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = TAB,
    line_sep: str = "\n",
) -> DataFrame:
    """Like :func:`read_tsv`, but cast to the schema. Unknown or malformed values become null."""
    return clean_columns(read_tsv(spark, path, schema, separator, line_sep), schema)


@dataclass(frozen=True)
class InferredLayout:
    """Headers and column types found by :func:`infer_layout`."""

    # Keyed by header line: the files that start with it, and its number of occurrences in them.
    files: Mapping[str, list[str]]
    header_copies: Mapping[str, int]
    # Keyed by (column name, null marker). The type is None for an all-null column.
    types: Mapping[tuple[str, str | None], str | None]


def infer_layout(
    spark: SparkSession,
    path: str,
    separator: str = TAB,
    markers: Sequence[str | None] = (None,),
) -> InferredLayout:
    """Infer the layout for :func:`read_tsv_inferred` in one scan, for all null ``markers``."""
    files = _group_files_by_header(spark, path)
    if not files:
        raise HeaderError(f"no file in {path} has a header")
    lines_by_header = {}
    for header, group in files.items():
        matched_header = F.when(F.col("value") == header, header)
        lines_by_header[header] = _read_lines(spark, group).withColumn(
            _COPY_OF, matched_header
        )
    raw_df = _parse_fields(lines_by_header, separator)

    type_keys = list(product(raw_df.drop(_COPY_OF).columns, markers))
    type_exprs = [
        _infer_column_type(known(named(name), marker or ""))
        for name, marker in type_keys
    ]
    header_counts, types = dict.fromkeys(files, 0), dict.fromkeys(type_keys)
    for header, count, *dtypes in (
        raw_df.groupBy(_COPY_OF).agg(F.count("*"), *type_exprs).collect()
    ):
        if header is not None:
            header_counts[header] = count
        # Header lines beyond one per file are treated as data.
        if header is None or count > len(files[header]):
            types = {
                key: _wider_type(types[key], dtype)
                for key, dtype in zip(type_keys, dtypes)
            }
    return InferredLayout(files, header_counts, types)


def read_tsv_inferred(
    spark: SparkSession,
    path: str,
    separator: str = TAB,
    marker: str | None = None,
    layout: InferredLayout | None = None,
) -> DataFrame:
    """Read files of unknown schema, taking names from headers and inferring types in an extra pass.

    A column is int, bigint or double if all its untrimmed values are, and otherwise string. A
    column containing the null marker is therefore a string, unless it is passed as ``marker``.
    Pass a precomputed ``layout`` to share the inference pass across reads of the same files.
    """
    layout = layout or infer_layout(spark, path, separator, [marker])
    lines_by_header = {}
    for header, files in layout.files.items():
        header_count = layout.header_copies[header]
        lines_by_header[header] = _drop_header_lines(
            _read_lines(spark, files), header, len(files), header_count
        )
    raw_df = _parse_fields(lines_by_header, separator)

    columns = [known(named(name), marker or "") for name in raw_df.columns]
    types = [layout.types[name, marker] or "string" for name in raw_df.columns]
    return raw_df.select([col.cast(dtype) for col, dtype in zip(columns, types)]).toDF(
        *raw_df.columns
    )


def write_quoted_tsv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with TSV files in the quoted layout, which round-trips any string."""
    write_csv(df, path, sep=TAB)


def unpack_archive(lines: DataFrame, dataset: str, folder: str) -> str:
    """Extract one dataset from a table of archived lines to text files and return their folder.

    There is no shuffle and a file may start at any line, so read them with the positional layout.
    """
    path = filesystem.join(folder, dataset)
    lines.filter(F.col("dataset") == dataset).select("raw_line").write.text(
        path, lineSep="\n"
    )
    return path


def unpack_with_headers(lines: DataFrame, dataset: str, folder: str) -> str:
    """Like :func:`unpack_archive`, but write every line under the header of its source file.

    Large files are split into chunks that repeat the header, so no single task writes one in full.
    """
    lines = lines.filter(F.col("dataset") == dataset)
    chunk_id = F.concat_ws(
        "-", F.sha1("file_name"), F.floor(F.col("line_no") / _LINES_PER_FILE)
    )
    line = F.struct("line_no", "line_id", "raw_line")
    chunks = lines.select("file_name", chunk_id.alias("piece"), line.alias("line"))
    chunk_starts = chunks.groupBy("file_name", "piece").agg(
        F.min("line").alias("start")
    )
    headers = chunk_starts.groupBy("file_name").agg(F.min("start").alias("line"))
    chunk_headers = join_group_summary(chunk_starts, headers, ["file_name"]).filter(
        F.col("line") != F.col("start")
    )

    path = filesystem.join(folder, dataset)
    partitioned_df = union_all([chunks, chunk_headers]).repartition("piece")
    sorted_df = partitioned_df.sortWithinPartitions("piece", "line").select(
        "piece", "line.raw_line"
    )
    sorted_df.write.partitionBy("piece").text(path, lineSep="\n")
    return path


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the non-empty files under a path by their first line."""
    file_uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    files = sorted(map(filesystem.from_uri, file_uris))
    with ThreadPoolExecutor(_HEADER_BATCH_SIZE) as pool:
        headers = pool.map(partial(filesystem.read_first_line, spark), files)
    groups = defaultdict(list)
    for file, header in zip(files, headers):
        if header is not None:
            groups[header].append(file)
    return groups


def _find_column_positions(
    header_names: list[str], names: Sequence[str]
) -> dict[str, int | None]:
    positions = {
        lower_ascii(name): i for i, name in reversed(list(enumerate(header_names)))
    }
    return {name: positions.get(lower_ascii(name)) for name in names}


def _escape_paths(files: list[str]) -> list[str]:
    return [filesystem.escape_glob(file) for file in files]


def _read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.read.text(_escape_paths(files), lineSep="\n", recursiveFileLookup=True)


def _drop_header_lines(
    lines: DataFrame, header: str, file_count: int, header_count: int | None = None
) -> DataFrame:
    """Drop one header line per file, keeping any further occurrences as data.

    Finding those occurrences requires a second scan unless ``header_count`` is given.
    """
    is_header = F.col("value") == header
    data_lines = lines.filter(~is_header)
    if header_count is None:
        return data_lines.union(lines.filter(is_header).offset(file_count))
    if header_count > file_count:
        return data_lines.union(
            lines.sparkSession.range(file_count, header_count).select(F.lit(header))
        )
    return data_lines


def _parse_fields(
    lines_by_header: Mapping[str, DataFrame], separator: str
) -> DataFrame:
    """Parse and union all lines, naming each column with the first casing seen in any header."""
    names, dfs = {}, []
    for header, lines in lines_by_header.items():
        header_names = header.removesuffix("\r").split(separator)
        for name in header_names:
            names.setdefault(lower_ascii(name), name)
        dfs.append(
            _fields(
                lines,
                _find_column_positions(header_names, list(names.values())),
                separator,
            )
        )
    return union_all(dfs)


def _fields(
    lines: DataFrame, positions: Mapping[str, int | None], separator: str
) -> DataFrame:
    raw = F.col("value")
    other_cols = lines.drop("value").columns
    line = F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)
    split_df = lines.filter(~is_blank(line)).withColumn(
        "fields", split_list(line, separator)
    )
    fields_df = split_df.select(
        *_select_fields(F.col("fields"), positions), *other_cols
    )
    return fields_df.select(
        *[empty_to_null(named(name)).alias(name) for name in positions], *other_cols
    )


def _infer_column_type(text: Column) -> Column:
    return F.when(F.count(text) > 0, infer_narrowest_type(text))


def _wider_type(left: str | None, right: str | None) -> str | None:
    return max(filter(None, (left, right)), key=TYPE_WIDENING_ORDER.index, default=None)


def _select_fields(fields: Column, positions: Mapping[str, int | None]) -> list[Column]:
    return [
        F.get(fields, F.lit(i).cast("int")).alias(name) for name, i in positions.items()
    ]


def _empty_dataframe(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast("string").alias(name) for name in names]
    )
