"""Readers and writers preserve all values. The corrupted lines and the password are synthetic."""

from __future__ import annotations

import gzip
import math
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmstrata.operators.components import connected_components
from filmstrata.schemas import RATINGS, RAW_RATINGS
from filmstrata.session import configured, with_defaults
from filmstrata.sources import filesystem, partitions, scratch, tsv_files
from filmstrata.sources.documents import DocumentStore
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.layers import FORMATS, IncompleteTableError, Layer
from tests.made_up_tables import NAMES, TYPES
from tests.support import assert_rows, recorded_events

EDGE_CASE_SCHEMA = "name string, score double, votes int"
EDGE_CASE_ROWS = [
    *[(name, 0.1 + 0.2, -(2**31)) for name in NAMES],
    *[("x", score, None) for score in (math.nan, math.inf, -math.inf, 1e-300)],
    (None, None, None),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_layer_round_trips_values_and_overwrites_old_data(
    spark, frame, tmp_path, file_format
):
    layer = Layer(str(tmp_path), file_format)
    df = frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)
    layer.write_all(
        spark,
        {"first": df.limit(1), "second": frame(EDGE_CASE_SCHEMA, [("stale", 0.0, 0)])},
    )
    assert layer.write(df, "second") == len(EDGE_CASE_ROWS)
    assert_rows(layer.read(spark, "second", df.schema), EDGE_CASE_ROWS)
    assert layer.read(spark, "first", df.schema).count() == 1


def test_read_fails_without_success_marker(spark, frame, tmp_path):
    layer = Layer(str(tmp_path))
    layer.write(frame("x int", [1]), "numbers")
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        layer.read(spark, "numbers")


def test_default_spark_csv_schema_is_resolved_from_header(spark, frame, tmp_path):
    rows = [("tt1", 'say "hi", all', 1999, "0417")]
    titles = frame(
        "tconst string, primaryTitle string, startYear int, genre_7 string", rows
    )
    titles.write.csv(str(tmp_path / "titles"), header=True)
    actual = Layer(str(tmp_path), "csv", {"escape": "\\"}).read(spark, "titles")
    assert actual.columns == ["tconst", "primarytitle", "startyear", "genre_7"]
    assert_rows(actual, rows)


def test_document_export_is_lossless_and_idempotent(spark, frame, tmp_path):
    store = DocumentStore.in_folder(str(tmp_path))
    df = frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)
    store.write_all(spark, {"titles": df, "ratings": df.limit(2)})
    store.write(df, "titles")
    assert_rows(store.read(spark, "titles", df.schema), EDGE_CASE_ROWS)
    assert store.read(spark, "ratings", df.schema).count() == 2


def test_store_rejects_shared_collection_and_hides_options_in_repr():
    with pytest.raises(ValueError, match="overwrite each other"):
        DocumentStore({"titles": "all", "ratings": "all"})
    assert "made-up" not in repr(
        DocumentStore({"titles": "t"}, options={"password": "made-up"})
    )


def test_reads_gzipped_tsv_with_quotes_and_malformed_lines(spark, tmp_path):
    lines = [
        "tconst\taverageRating\tnumVotes",
        '"tt1\t7.5\t12.0',
        " \t",
        "tconst\tagain",
    ]
    lines += ['"tt2"\t\\N', "# 3\t7,5\t 4 \textra"]
    path = tmp_path / "ratings.tsv.gz"
    path.write_bytes(gzip.compress("\n".join(lines).encode()))

    raw_rows = [('"tt1', "7.5", "12.0"), ('"tt2"', "\\N", None), ("# 3", "7,5", " 4 ")]
    assert_rows(tsv_files.read_tsv(spark, str(path), RAW_RATINGS), raw_rows)
    typed_rows = [('"tt1', 7.5, 12), ('"tt2"', None, None), ("# 3", None, 4)]
    assert_rows(tsv_files.read_tsv_typed(spark, str(path), RATINGS), typed_rows)


def test_delimiter_and_line_separator_are_configurable(spark, tmp_path):
    (tmp_path / "ratings.txt").write_bytes(b"tconst|a|n\r\ntt1|7.5|3\r\n")
    actual = tsv_files.read_tsv_typed(spark, str(tmp_path), RATINGS, "|", "\r\n")
    assert_rows(actual, [("tt1", 7.5, 3)])


@pytest.mark.parametrize("layout", ["header", "quoted"])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, layout):
    files = {
        "plain [1] 100%.tsv": b"tconst\taverageRating\tnumVotes\ntt1\t7.5\t120\n",
        "swapped.tsv": b"\xef\xbb\xbfNUMVOTES\tbatch\taveragerating\ttconst\r\n9\tx\t\\N\ttt2\r\n",
        "packed.tsv.gz": gzip.compress(
            b"tconst\tnumVotes\taverageRating\r\ntt3\t5\t\r\n"
        ),
        "empty.tsv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    actual = tsv_files.DumpFormat(layout=layout).read(spark, str(tmp_path), RAW_RATINGS)
    assert_rows(
        actual, [("tt1", "7.5", "120"), ("tt2", "\\N", "9"), ("tt3", None, "5")]
    )


def test_header_with_missing_columns_is_rejected_unless_allowed(spark, tmp_path):
    (tmp_path / "ratings.tsv").write_text("id\tnumVotes\ntt1\t120\n")
    with pytest.raises(
        tsv_files.HeaderError, match="does not name tconst, averagerating"
    ):
        tsv_files.DumpFormat().read(spark, str(tmp_path), RAW_RATINGS)
    lenient_format = tsv_files.DumpFormat(allow_missing=True)
    assert_rows(
        lenient_format.read(spark, str(tmp_path), RAW_RATINGS), [(None, None, "120")]
    )


@pytest.mark.parametrize(("ending", "is_split"), [("", True), ("\n", False)])
def test_csv_is_splittable_unless_multiline(spark, frame, tmp_path, ending, is_split):
    rows = [row for row in EDGE_CASE_ROWS if not {"\n", "\r"} & set(row[0] or "")]
    df = frame(EDGE_CASE_SCHEMA, [*rows, (f"last{ending}", 0.0, 0)]).coalesce(1)
    layer = Layer(str(tmp_path), "csv")
    layer.write(df, "names")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = layer.read(spark, "names", df.schema)
        assert (
            actual.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split
        assert_rows(actual, df)


@pytest.mark.parametrize(("marker", "year_type"), [(None, "string"), ("\\N", "int")])
def test_inferring_nullable_numbers_requires_null_marker(
    spark, tmp_path, marker, year_type
):
    (tmp_path / "titles.tsv").write_text(
        'name\tyear\tscore\n"Open\t1999\t7\nB\t\\N\t7.5\n'
    )
    actual = tsv_files.read_tsv_inferred(spark, str(tmp_path), marker=marker)
    assert actual.dtypes == [
        ("name", "string"),
        ("year", year_type),
        ("score", "double"),
    ]
    assert_rows(actual.select("name", "score"), [('"Open', 7.0), ("B", 7.5)])


def test_reads_with_different_null_markers_share_one_inference_scan(spark, tmp_path):
    lines = ["name\tyear", "a\t\\N", *[f"b\t{year}" for year in range(1900, 2000)]]
    path = tmp_path / "titles.tsv"
    path.write_text("\n".join(lines))
    with recorded_events(spark, tmp_path) as events:
        layout = tsv_files.infer_layout(spark, str(path), markers=[None, "\\N"])
        for marker, year_type in ((None, "string"), ("\\N", "int")):
            actual = tsv_files.read_tsv_inferred(
                spark, str(path), marker=marker, layout=layout
            )
            assert (
                actual.dtypes[1] == ("year", year_type)
                and len(actual.collect()) == len(lines) - 1
            )
    assert sum(events.per_task("Input Metrics", "Records Read")) == 3 * len(lines)


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("files", "types", "rows"),
    [
        pytest.param(["a|b\n", ""], {"a": "string", "b": "string"}, [], id="no rows"),
        pytest.param(
            ["a|b\n1|\n \t\n1|\n|\\N\n\n2\n", "a|b\n"],
            {"a": "int", "b": "string"},
            [(1, None), (1, None), (None, None), (2, None)],
            id="nulls, repeats, blank and short lines",
        ),
        pytest.param(
            ["a|7|8\n1|1.5|\na|7|8\na|7|8\n", "a|7|8\n"],
            {"a": "string", "7": "double", "8": "int"},
            [("1", 1.5, None), ("a", 7.0, 8), ("a", 7.0, 8)],
            id="further copies of the header are data",
        ),
        pytest.param(
            ["value|fields\n1|2\n", "FIELDS|a.b\r\n3000000000|4\r\n", "c\nc\n"],
            {"value": "int", "fields": "bigint", "a.b": "int", "c": "string"},
            [(1, 2, None, None), (None, 3000000000, 4, None), (None, None, None, "c")],
            id="several headers",
        ),
        pytest.param(["\n1\n\n"], {"": "int"}, [(1,)], id="a blank header"),
    ],
)
def test_schema_inference_handles_edge_case_files(spark, tmp_path, files, types, rows):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.txt").write_bytes(text.encode())
    actual = tsv_files.read_tsv_inferred(spark, str(tmp_path), "|", "\\N")
    assert actual.dtypes == list(types.items())
    assert_rows(actual, rows)


def test_each_distinct_string_gets_its_own_partition(spark, frame, tmp_path):
    types_df = frame("kind string", TYPES)
    encoded_df = types_df.withColumn(
        "folder", partitions.to_partition_value(F.col("kind"))
    )
    partitions.overwrite_partitioned(encoded_df, str(tmp_path), "folder")
    assert len(list(tmp_path.glob("folder=*"))) == len(set(TYPES))
    assert_rows(
        partitions.read_partitioned(spark, str(tmp_path)).select("kind"), types_df
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark, frame):
    (file,) = scratch.materialize(frame("x int", [1]).coalesce(1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_staging_cleanup_preserves_other_scratch_tables(spark, frame):
    materialized_df = scratch.materialize(frame("x int", [1]))
    with scratch.staging_folder(spark) as folder:
        scratch.write_scratch(materialized_df, filesystem.join(folder, "copy"))
    assert not filesystem.exists(spark, folder)
    assert_rows(materialized_df, [(1,)])


def test_connected_components_cleans_up_intermediate_results(spark, frame):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    edges = frame("a int, b int", [(n, n + 1) for n in range(12)])
    assert connected_components(edges).first().group_size == 13
    assert len(set(checkpoint_dir.iterdir()) - before) == 1


def test_defaults_respect_session_config_and_persist_until_last_context_exits(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    preset_key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        with with_defaults(spark, {unset_key: "3", preset_key: "3"}):
            stack.enter_context(with_defaults(spark, {unset_key: "3"}))
            assert spark.conf.get(preset_key) == "8"
        assert spark.conf.get(unset_key) == "3"
    assert spark.conf.get(unset_key, None) is None


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


class TestKeyedTable:
    SCHEMA = "key string, score int"
    ROWS = [("a", 1), ("a", 1), ("b", 2), (None, 3)]

    @pytest.fixture
    def table(self, spark, frame, tmp_path) -> KeyedTable:
        table = KeyedTable(spark, str(tmp_path), "key")
        table.overwrite(frame(self.SCHEMA, self.ROWS))
        return table

    def test_upsert_replaces_all_rows_for_key_and_can_add_columns(self, table, frame):
        table.upsert(frame(f"{self.SCHEMA}, note string", [("a", 9, "new")]))
        assert_rows(table.read(), [("a", 9, "new"), ("b", 2, None), (None, 3, None)])

    def test_replace_can_delete_keys_or_write_multiple_rows_per_key(self, table, frame):
        table.replace(
            frame("key string", ["a", "b"]), frame(self.SCHEMA, [("b", 5), ("b", 5)])
        )
        assert_rows(table.read(), [("b", 5), ("b", 5), (None, 3)])
        assert_rows(table.read(frame("key string", ["a", "b"])), [("b", 5), ("b", 5)])

    def test_snapshot_and_last_change_are_readable_after_compaction(self, table, frame):
        snapshot = table.snapshot()
        table.replace(frame("key string", ["a", "b"]), frame(self.SCHEMA, [("b", 5)]))
        table.compact()
        assert_rows(snapshot.read(), self.ROWS)
        assert_rows(table.read_last_change(), [("b", 5)])

    def test_every_file_is_sorted_by_key(self, table, frame, tmp_path):
        df = frame(self.SCHEMA, [(key, 0) for key in "dbeac"]).repartition(2)
        table.overwrite(df)
        table.upsert(df)
        table.replace(frame("key string", "edcba").coalesce(1), df)
        table.compact()
        for file in tmp_path.rglob("part-*"):
            keys = pq.ParquetFile(file).read()["key"].drop_null().to_pylist()
            assert keys == sorted(keys)

    def test_uncommitted_write_is_ignored(self, table, frame, tmp_path):
        table.upsert(frame(self.SCHEMA, [("a", 9)]))
        (tmp_path / "changes" / "_commit=2" / "_SUCCESS").unlink()
        assert_rows(table.read(), self.ROWS)
        table.upsert(frame(self.SCHEMA, [("c", 4)]))
        assert_rows(table.read(), [*self.ROWS, ("c", 4)])

    def test_compaction_merges_changes_without_affecting_existing_readers(
        self, table, frame
    ):
        original_df = table.read()
        for score in range(3):
            assert table.compact(min_changes=3) == 0
            table.upsert(frame(self.SCHEMA, [("a", score)]))
        assert table.compact(min_changes=3) == 3
        assert all("/full/" in file for file in table.read().inputFiles())
        assert_rows(table.read(), [("a", 2), ("b", 2), (None, 3)])
        assert len(table.superseded_folders()) == 4
        assert_rows(original_df, self.ROWS)

    def test_change_during_compaction_is_applied_exactly_once(
        self, table, frame, monkeypatch
    ):
        original_read = KeyedTable.read

        def replace_then_read(instance: KeyedTable):
            instance.replace(frame("key string", ["b"]), frame(self.SCHEMA, [("b", 7)]))
            return original_read(instance)

        table.upsert(frame(self.SCHEMA, [("a", 9)]))
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "read", replace_then_read)
            table.compact()
        assert_rows(table.read(), [("a", 9), ("b", 7), (None, 3)])
