"""Incremental merges match a full rebuild, regardless of delivery order or interruptions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.reshape import align_to_schema
from filmstrata.plans import partitioned
from filmstrata.plans.joined import gold_rows
from filmstrata.plans.merges import (
    IncrementalGold,
    current_ratings,
    merge_ratings,
    initialize_ratings,
)
from filmstrata.queries.incremental_sql import REFRESH_GOLD_INCREMENTALLY
from filmstrata.queries.layer_jobs_sql import SILVER_TO_GOLD
from filmstrata.schemas import (
    GOLD,
    RATING_FEED,
    RATINGS,
    RAW_RATINGS,
    RAW_TITLES,
    TITLE_FEED,
)
from filmstrata.session import SKEW_DEFAULTS, configured
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.tables import read_catalog, read_table, read_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    recorded_events,
)


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def feeds(spark, data_dir) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, "title_feed", "rating_feed").values())


@pytest.fixture
def tables(spark, data_dir, tmp_path) -> IncrementalGold:
    tables = IncrementalGold.under(spark, str(tmp_path))
    tables.start(*read_catalog(spark, data_dir))
    return tables


def test_merges_late_and_duplicate_deliveries_after_compaction(tables, feeds, data_dir):
    tables.apply(*[feed.filter(F.month("received_at") > 2) for feed in feeds])
    tables.titles.compact()
    tables.apply(*feeds)
    assert_matches_sql(
        align_to_schema(tables.gold.read(), GOLD), REFRESH_GOLD_INCREMENTALLY, data_dir
    )


def test_retry_recovers_from_failure_between_silver_and_gold(
    tables, feeds, data_dir, monkeypatch
):
    def raise_interrupted(*args) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", raise_interrupted)
        tables.apply(*feeds)
    assert_matches_sql(tables.gold.read(), SILVER_TO_GOLD, data_dir)

    tables.apply(*feeds)
    assert_matches_sql(
        align_to_schema(tables.gold.read(), GOLD), REFRESH_GOLD_INCREMENTALLY, data_dir
    )


@pytest.mark.parametrize("hot_side", ["titles", "ratings"])
def test_hot_key_is_distributed_across_tasks(spark, frame, tmp_path, hot_side):
    num_rows = 90_000
    row_id = F.col("id")
    received_at = datetime(2025, 1, 1)

    def build_join_side(side: str, value_column: str) -> DataFrame:
        key = F.when((row_id % 3 == 0) & F.lit(side == hot_side), 0).otherwise(row_id)
        columns = key.cast("string").alias("tconst"), F.hash(row_id).alias(value_column)
        return spark.range(num_rows, numPartitions=8).select(*columns)

    # The delivery updates the hot key on the unskewed side, so all its rows are joined again.
    changes = [(1, received_at, received_at, False, "0", *[None] * 8)] * (
        hot_side == "ratings"
    )
    updates = [(1, received_at, received_at, "0", "7.5", "10")] * (hot_side == "titles")
    tables = IncrementalGold.under(spark, str(tmp_path / "tables"))
    with configured(
        spark,
        LARGE_SCALE_CONF | SKEW_DEFAULTS | {"spark.sql.files.minPartitionNum": "8"},
    ):
        tables.start(
            build_join_side("titles", "startyear"),
            build_join_side("ratings", "numvotes"),
        )
        with recorded_events(spark, tmp_path) as events:
            tables.apply(frame(TITLE_FEED, changes), frame(RATING_FEED, updates))

    assert tables.gold.read().filter("tconst = '0'").count() == num_rows // 3
    assert (
        max(events.per_task("Shuffle Read Metrics", "Total Records Read"))
        < num_rows / 6
    )
    assert max(events.per_task("Output Metrics", "Records Written")) < num_rows / 6


def test_unmatched_rows_are_not_shuffled(spark, frame, tmp_path):
    num_rows, timestamp = 40_000, datetime(2025, 1, 1)
    keys_df = spark.range(num_rows).withColumn(
        "tconst", F.format_string("tt%05d", "id")
    )
    titles = keys_df.select("tconst", F.lit(1999).alias("startyear"))
    ratings = keys_df.filter("id % 10 = 0").select("tconst", F.lit(1).alias("numvotes"))
    # The updated keys span the whole table, so a key range filter prunes almost nothing.
    updates = [
        (n, timestamp, timestamp, f"tt{n:05d}", "7.5", "10")
        for n in range(0, num_rows, 1000)
    ]

    tables = IncrementalGold.under(spark, str(tmp_path / "tables"))
    with configured(spark, LARGE_SCALE_CONF):
        with recorded_events(spark, tmp_path) as load_events:
            tables.start(titles, ratings)
        with recorded_events(spark, tmp_path) as merge_events:
            tables.apply(frame(TITLE_FEED, []), frame(RATING_FEED, updates))

    assert_rows(tables.gold.read().groupBy("numvotes").count(), [(1, 3960), (10, 40)])
    assert (
        sum(merge_events.per_task("Shuffle Write Metrics", "Shuffle Records Written"))
        < num_rows / 10
    )
    assert (
        sum(load_events.per_task("Shuffle Write Metrics", "Shuffle Records Written"))
        < num_rows / 3
    )


def test_merge_joins_only_late_records(spark, frame, tmp_path):
    january = datetime(2025, 1, 1)
    february = datetime(2025, 2, 1)
    num_keys = 2000
    first_batch = [(n, january, january, str(n), "5.0", "1") for n in range(num_keys)]
    first_batch[-1] = (
        num_keys - 1,
        january,
        datetime(2025, 1, 20),
        str(num_keys - 1),
        "5.0",
        "1",
    )
    # Two late records are stale. The other two replace the stored record, one on the ID tie-breaker.
    late_times = {
        0: None,
        1: datetime(2024, 12, 1),
        2: january,
        3: datetime(2025, 1, 10),
    }
    second_batch = [
        (num_keys + n, february, late_times.get(n, february), str(n), "6.0", "2")
        for n in range(num_keys)
    ]

    table = KeyedTable(spark, str(tmp_path / "table"), "tconst")
    initialize_ratings(table, frame(RATINGS, []))
    merge_ratings(table, frame(RATING_FEED, first_batch))
    with configured(spark, LARGE_SCALE_CONF), recorded_events(
        spark, tmp_path
    ) as events:
        merge_ratings(table, frame(RATING_FEED, second_batch))

    votes = current_ratings(table).select("tconst", "numvotes")
    assert_rows(votes, [(str(n), 1 if n < 2 else 2) for n in range(num_keys)])
    assert events.most_rows_from("Join") == len(late_times)


def test_backlog_read_amplification_is_bounded(spark, frame, tmp_path):
    num_keys = 2000
    months = [datetime(2025, month, 1) for month in (1, 2, 3)]
    keys_df = spark.range(num_keys).select(F.col("id").cast("string").alias("tconst"))
    updates = [
        (month.month * num_keys + n, month, month, str(n), "7.5", str(month.month))
        for month in months
        for n in range(num_keys)
    ]

    tables = IncrementalGold.under(spark, str(tmp_path / "tables"))
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        tables.start(keys_df.withColumn("startyear", F.lit(1999)), frame(RATINGS, []))
        with recorded_events(spark, tmp_path) as events:
            tables.apply(frame(TITLE_FEED, []), frame(RATING_FEED, updates))

    assert_rows(tables.gold.read().groupBy("numvotes").count(), [(3, num_keys)])
    assert sum(events.per_task("Input Metrics", "Records Read")) < 11 * len(updates)


def test_merged_edge_case_records_match_full_rebuild(spark, frame, tmp_path):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    titles = [
        ("twice", "a"),
        ("twice", "a"),
        ("gone", "b"),
        ("late", None),
        (None, "c"),
    ]
    ratings = [
        ("twice", 1.0, 1),
        ("gone", 2.0, 2),
        *[("late", None, 3)] * 2,
        (None, 4.0, 4),
    ]
    # February has only late title changes. March's valid change is newer than those but still late.
    changes = [
        (1, january, datetime(2025, 1, 20), None, "new", *[None] * 7, "d,e"),
        (2, february, datetime(2025, 1, 5), False, "late", *[None] * 7, "f"),
        (3, february, None, True, "gone", *[None] * 8),
        (4, march, datetime(2025, 1, 10), True, "new", *[None] * 8),
        (5, march, march, False, None, *[None] * 8),
    ]
    updates = [
        *[(1, january, january, "twice", "5.0", "5")] * 2,
        (2, march, None, "twice", "6.0", "6"),
        (2, march, None, "new", "7.0", "7"),
        (3, march, march, "", "8.0", "8"),
    ]
    expected = [
        *[("twice", "a", None, 5), ("late", "f", None, 3)] * 2,
        ("new", "d", "e", 7),
    ]

    tables = IncrementalGold.under(spark, str(tmp_path))
    tables.start(
        frame("tconst string, genre_1 string", titles), frame(RATINGS, ratings)
    )
    tables.apply(frame(TITLE_FEED, changes), frame(RATING_FEED, updates))
    assert_rows(
        tables.gold.read().select("tconst", "genre_1", "genre_2", "numvotes"), expected
    )


def test_first_delivery_can_evolve_gold_schema(spark, frame, tmp_path):
    received_at = datetime(2025, 1, 1)
    changes = [(1, received_at, received_at, False, "tt1", *[None] * 7, "a,b")]
    tables = IncrementalGold.under(spark, str(tmp_path))
    tables.start(
        frame("tconst string, genre_1 string", []), frame(RATINGS, [("tt1", 1.0, 1)])
    )
    tables.apply(frame(TITLE_FEED, changes), frame(RATING_FEED, []))
    assert_rows(tables.gold.read().select("tconst", "genre_2"), [("tt1", "b")])


@pytest.mark.parametrize("year", ["-0044", "+12025"])
def test_merge_keeps_microsecond_precision_for_extreme_years(
    spark, frame, tmp_path, year
):
    records = [
        (1, datetime(2025, 1, 1), f"{year}-03-15 12:00:00.000002", "tt1", "5.0", "1"),
        (2, datetime(2025, 2, 1), f"{year}-03-15 12:00:00.000001", "tt1", "6.0", "2"),
    ]
    metadata_ddl = "update_id bigint, received_at timestamp_ntz, published_at string, "
    feed = frame(metadata_ddl + RAW_RATINGS.toDDL(), records)

    table = KeyedTable(spark, str(tmp_path), "tconst")
    initialize_ratings(table, frame(RATINGS, []))
    merge_ratings(
        table, feed.withColumn("published_at", F.to_timestamp_ntz("published_at"))
    )
    assert_rows(current_ratings(table), [("tt1", 5.0, 1, 1)])


def test_type_refresh_rewrites_only_its_partition(spark, data_dir, tmp_path):
    partitioned.store_gold_by_type(
        gold_rows(*read_catalog(spark, data_dir)), str(tmp_path)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    partitioned.refresh_type_partition(
        str(tmp_path), "movie", read_table(spark, data_dir, "rating_feed")
    )
    rewritten = mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    assert {path.parent.name for path, _ in rewritten} == {"type=movie"}


def test_delivery_overwrites_only_its_partition_and_can_add_columns(
    spark, frame, tmp_path
):
    def write_delivery(month: int, genres: str) -> int:
        df = frame(RAW_TITLES, [(f"tt{month}", *[None] * 7, genres)])
        return partitioned.write_delivery_partition(
            str(tmp_path), date(2025, month, 1), df
        )

    assert write_delivery(1, "\\N") == 0
    january_mtimes = get_file_mtimes(tmp_path)
    assert (write_delivery(2, "a"), write_delivery(2, "a,b,c,d,e,f,g")) == (1, 7)

    assert january_mtimes.items() <= get_file_mtimes(tmp_path).items()
    stored_df = partitioned.read_deliveries(spark, str(tmp_path))
    assert_rows(stored_df.select("tconst", "genre_7"), [("tt1", None), ("tt2", "g")])

    partitioned.write_delivery_partition(
        str(tmp_path), date(2025, 2, 1), frame(RAW_TITLES, [])
    )
    assert_rows(
        partitioned.read_deliveries(spark, str(tmp_path)).select("tconst"), [("tt1",)]
    )
