"""Read the corpus tables, each stored as ``<name>.parquet`` in a data directory.

=================  ================================================
``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, quality and toxic (0 or 1), for some IDs
``benchmark``      item_id, text
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
=================  ================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sources import filesystem


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its stored columns."""
    return spark.read.parquet(filesystem.join(data_dir, f"{table_name}.parquet"))
