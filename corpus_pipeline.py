"""Build a training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Its result is
materialized as Parquet in the session's shared directory, so losing an executor never triggers
recomputation of an earlier stage.

All stages preserve their input columns, regardless of name; the last also adds columns. Texts are
never truncated. IDs may be null or non-unique, since documents are also identified by their text,
and nulls in other columns pass through. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm import recipe
from filmstrata.llm.decontamination import find_contamination
from filmstrata.llm.frames import unpack_documents
from filmstrata.llm.near_duplicates import drop_near_duplicates
from filmstrata.llm.substrings import find_repeated_passages
from filmstrata.llm.tables import read_corpus_table
from filmstrata.session import get_session
from filmstrata.sources.scratch import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts score 0 and are dropped. Duplicate rows get the same prediction. If there
    are no labels, every text with at least one word is kept.
    """
    model = recipe.train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return unpack_documents(
        model.score(_pack_documents(docs)).filter(F.col("predicted") == 1), docs, "text"
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Duplicate rows form a cluster, as do all texts that are null or have no words.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 or more words and drop documents left with no words.

    Null and empty texts pass through unchanged. Passages in duplicate rows count as duplicated.
    """
    return _apply_clean_text(
        find_repeated_passages(_pack_documents(docs)), "n_removed", docs
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every word 10-gram found in the benchmark and drop documents left with no words.

    Null and empty texts pass through unchanged. Duplicate rows produce the same result.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_clean_text(
        find_contamination(_pack_documents(docs), benchmark), "n_hit", docs
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents so that each language gets its target share of tokens.

    Adds ``domain``, ``rate`` and ``copy``, replacing any existing columns with those names. Null
    and empty texts have no tokens and are dropped. Duplicate rows are each sampled equally often.
    """
    mixture = recipe.fit_language_mixture(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return unpack_documents(
        mixture.sample(_pack_documents(docs)), docs, "text", ("domain", "rate", "copy")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, cleaning up intermediate results."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous_docs is not source_docs:
                workspace.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    args = parser.parse_args(argv)
    run(get_session("corpus pipeline"), args.data).write.parquet(args.output)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting all non-text columns in a struct so they are not overwritten."""
    passthrough_cols = [named(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))


def _apply_clean_text(
    cleaned_df: DataFrame, removed_count_col: str, docs: DataFrame
) -> DataFrame:
    """Replace ``text`` with ``clean_text`` and recompute ``n_chars`` for modified documents."""
    is_modified = F.col(removed_count_col) > 0
    cleaned_df = cleaned_df.filter(
        ~is_modified | (F.col(removed_count_col) < F.col("n_words"))
    )
    updates = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, length).otherwise(F.col("others.n_chars"))
        updates["others"] = F.col("others").withField("n_chars", n_chars)
    return unpack_documents(cleaned_df.withColumns(updates), docs, "text")


if __name__ == "__main__":
    main()
