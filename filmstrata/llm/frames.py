"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.functions.names import named
from filmstrata.llm.arrays import lengths_to_offsets
from filmstrata.operators import skew

# Chunk size limits that bound UDF memory usage. An oversized text gets its own chunk.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2**12

# Identifies documents even when ids are null or duplicated. Only duplicate rows share a key.
DOC_KEY_COLUMNS = ["id_key", "text_key"]


def with_computed_fields(
    df: DataFrame,
    func: Callable[..., pa.StructArray],
    schema: str,
    input_cols: Sequence[Column],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``input_cols`` and add the returned struct fields as columns.

    The first input must be the text column. Only the input columns are serialized to Python.
    Existing columns with the same name as an output field are replaced.
    """

    def compute(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*chunk) for chunk in _iter_chunks(columns, chunk_bytes)]
        )

    return_type = StructType.fromDDL(schema)
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in return_type.names
    ]
    # Wrap the UDF in a generator so Spark does not re-evaluate it for a filter on its result.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute, return_type)(*input_cols))),
    )


def flat_map_chunks(
    df: DataFrame, func: Callable[..., pa.StructArray], schema: str
) -> DataFrame:
    """Map each chunk to any number of rows with ``func``. The first column must be the text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, CHUNK_BYTES):
                yield pa.RecordBatch.from_struct_array(func(*chunk))

    return df.mapInArrow(compute, schema)


def pack_with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``text`` and ``DOC_KEY_COLUMNS``, nesting the rest in ``others`` to avoid clashes."""
    return docs.select(
        named(text_col).alias("text"),
        F.coalesce(named(id_col).try_cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(named(id_col), named(text_col)).alias("text_key"),
        F.struct(*[named(name) for name in docs.columns if name != text_col]).alias(
            "others"
        ),
    )


def unpack_documents(
    df: DataFrame, original_df: DataFrame, text_col: str, added_cols: Sequence[str] = ()
) -> DataFrame:
    """Undo :func:`pack_with_keys`: select ``original_df``'s columns, then ``added_cols``."""
    restored_cols = [
        (F.col("text") if name == text_col else F.col("others")[name]).alias(name)
        for name in original_df.columns
        if name.lower() not in added_cols
    ]
    return df.select(*restored_cols, *added_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to spread them across tasks.

    Adaptive query execution detects skew by compressed size, so it misses large groups of nearly
    identical rows. Hot keys are detected by row count instead, which reads only the join key.
    """
    hash_col = unique_column_name(df, "_code")
    salt_col = unique_column_name(df, "_salt")
    df, lookup_df = (
        side.withColumn(hash_col, F.xxhash64(join_key)) for side in (df, lookup_df)
    )
    salt_counts = skew.compute_salt_counts(df, hash_col)
    # Salting by partition id spreads even identical rows and is stable across task retries.
    salted_df = df.withColumn(
        salt_col, skew.assign_salt(hash_col, salt_counts, F.spark_partition_id())
    )
    replicated_df = lookup_df.withColumn(
        salt_col, skew.explode_salts(hash_col, salt_counts)
    )
    return (
        salted_df.drop(hash_col)
        .join(replicated_df.drop(hash_col), [join_key, salt_col], "left")
        .drop(salt_col)
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_docs: int,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_docs`` labelled documents, sampled by id hash.

    Null ids and labels are ignored. Duplicate ids use their minimum label and minimum text.
    Only the sampled ids are broadcast, so the corpus is not shuffled.
    """
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    sampled_labels = (
        labels.groupBy(named(id_col).alias("id"))
        .agg(F.min(named(label_col)).alias("label"))
        .dropna()
        .join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_docs)
    )
    sample = texts.join(F.broadcast(sampled_labels), "id")
    return sample.groupBy("id", "label").agg(F.min("text").alias("text"))


def _iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    offsets = lengths_to_offsets(pc.binary_length(columns[0]).fill_null(0).to_numpy())
    start = 0
    while start < len(columns[0]):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
        yield [column.slice(start, n_rows) for column in columns]
        start += n_rows
