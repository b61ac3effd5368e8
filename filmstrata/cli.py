"""Build and maintain the bronze, silver and gold layers of a catalog of titles and ratings."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from filmstrata import queries
from filmstrata.functions.parsing import NULL_MARKER
from filmstrata.operators import profile
from filmstrata.plans import full_run
from filmstrata.plans.gold import run_gold_job
from filmstrata.plans.merges import IncrementalGold
from filmstrata.plans.silver import run_silver_job
from filmstrata.schemas import DATASETS, KEY
from filmstrata.session import get_session
from filmstrata.sources import filesystem
from filmstrata.sources.documents import DocumentStore
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.layers import FORMATS, Layer, Report
from filmstrata.sources.tables import TABLE_SCHEMAS
from filmstrata.sources.tsv_files import LAYOUTS, TAB, DumpFormat, read_tsv_inferred
from filmstrata.streaming import jobs
from filmstrata.streaming.io import StreamRun, read_inbox

_FEED_INPUTS = ("title_feed", "rating_feed")

# Maps each streaming job to its input names.
_STREAM_JOB_INPUTS = {
    jobs.silver_titles: ["title_feed"],
    jobs.current_ratings: ["rating_feed"],
    jobs.gold_ratings: ["rating_feed", "titles"],
    jobs.first_week_ratings: ["title_feed", "rating_feed"],
    jobs.feed_quality: ["rating_feed"],
    jobs.live_histogram: ["rating_feed"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its report, if any, as JSON."""
    args = _build_parser().parse_args(argv)
    report = args.handler(args)
    if report is not None:
        print(json.dumps(report, indent=2))


def _explore(args: Namespace) -> Report:
    """Infer the schema of delimited files with a header and count nulls per column."""
    df = read_tsv_inferred(
        _get_spark_session(args), args.path, args.separator, args.unknown
    )
    schema_info = profile.declared_layout(df.schema), profile.nullability(df.schema)
    return profile.profile_report(df, *schema_info, profile.null_count)


def _run(args: Namespace) -> Report:
    """Build silver, document collections, figure data and gold from the raw files."""
    paths = args.titles, args.ratings
    return full_run.run_from_files(
        _get_spark_session(args),
        *paths,
        _build_targets(args),
        args.run_id,
        _build_dump_format(args),
    )


def _reload(args: Namespace) -> Report:
    """Run a full load from a new dump and record which gold rows are kept, added and removed."""
    spark = _get_spark_session(args)
    paths = (args.titles, args.ratings)
    report, changes_df = full_run.reload_from_files(
        spark, *paths, _build_targets(args), _build_dump_format(args)
    )
    audit = Layer(filesystem.join(args.output, "audit"))
    audit.write(changes_df, "gold_changes")
    counts_df = audit.read(spark, "gold_changes").groupBy("change").count()
    return {**report, "gold_changes": dict(counts_df.collect())}


def _silver(args: Namespace) -> Report:
    """Build both silver tables from the raw files and report a detailed data profile."""
    return run_silver_job(
        _get_spark_session(args),
        args.titles,
        args.ratings,
        _build_silver_layer(args),
        _build_dump_format(args),
    )


def _gold(args: Namespace) -> Report:
    """Build the gold layer and figure data from the two silver tables."""
    gold = Layer(args.gold, args.gold_format)
    return run_gold_job(
        _get_spark_session(args), _build_silver_layer(args), gold, Layer(args.figures)
    )


def _seed(args: Namespace) -> None:
    """Initialize the incremental silver and gold tables from an existing silver layer."""
    spark = _get_spark_session(args)
    silver = _build_silver_layer(args)
    tables = IncrementalGold.under(spark, args.tables)
    tables.start(silver.read(spark, "titles"), silver.read(spark, "ratings"))


def _merge(args: Namespace) -> Report:
    """Merge title and rating deliveries into the seeded silver and gold tables."""
    spark = _get_spark_session(args)

    def read_feed(name: str) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*getattr(args, name))

    months = IncrementalGold.under(spark, args.tables).apply(
        *map(read_feed, _FEED_INPUTS)
    )
    return {"deliveries": [month.isoformat() for month in months]}


def _compact(args: Namespace) -> Report:
    """Compact a merged or streamed table's changes into a snapshot, allowing concurrent writes."""
    table = KeyedTable(_get_spark_session(args), args.table, args.key)
    compacted_changes = table.compact(args.min_changes)
    return {
        "changes_folded": compacted_changes,
        "superseded_folders": table.superseded_folders(),
    }


def _stream(args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in its input directories."""
    spark = _get_spark_session(args)

    def read_input(name: str) -> DataFrame:
        if name in _FEED_INPUTS:
            return read_inbox(
                spark, getattr(args, name), TABLE_SCHEMAS[name], args.batch_bytes
            )
        return _build_silver_layer(args).read(spark, name)

    inputs = {name: read_input(name) for name in _STREAM_JOB_INPUTS[args.job]}
    run_config = StreamRun(args.checkpoint, args.interval, args.partitions)
    args.job(run_config, args.output, **inputs).awaitTermination()


def _query(args: Namespace) -> Report | None:
    """Run a predefined query and show its first rows or write the full result."""
    result_df = queries.get_queries_by_name()[args.name](
        _get_spark_session(args), args.data
    )
    if args.output:
        return {"rows": Layer(args.output, args.format).write(result_df, args.name)}
    result_df.show(truncate=40)
    return None


def _list(args: Namespace) -> Report:
    """List the predefined queries."""
    return {
        name: _get_docstring_summary(query)
        for name, query in queries.get_queries_by_name().items()
    }


def _get_spark_session(args: Namespace) -> SparkSession:
    return get_session(f"filmstrata {args.command}", args.master, dict(args.conf))


def _build_silver_layer(args: Namespace) -> Layer:
    return Layer(args.silver, args.silver_format, dict(args.silver_option))


def _build_dump_format(args: Namespace) -> DumpFormat:
    return DumpFormat(args.separator, args.layout, args.allow_missing)


def _build_targets(args: Namespace) -> full_run.Targets:
    defaults = full_run.Targets.under(args.output)
    collection_names = {
        table: getattr(args, f"{table}_collection") for table in DATASETS
    }
    if args.document_format:
        store = DocumentStore(
            collection_names,
            args.document_format,
            "collection",
            dict(args.document_option),
        )
    else:
        store = DocumentStore.in_folder(
            filesystem.join(args.output, "documents"), collection_names
        )
    silver = replace(defaults.silver, root=args.silver or defaults.silver.root)
    gold = replace(defaults.gold, root=args.gold or defaults.gold.root)
    return replace(defaults, silver=silver, gold=gold, documents=store)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filmstrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give it"
    )
    _add_key_value_argument(parser, "--conf", "Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        return subparser

    explore_parser = add_command("explore", _explore)
    explore_parser.add_argument("path", help="file or folder")
    explore_parser.add_argument(
        "--separator", default=TAB, help="text between fields (default: a tab)"
    )
    explore_parser.add_argument(
        "--unknown", default=NULL_MARKER, help="text for null (default: %(default)s)"
    )

    run_parser = add_command("run", _run)
    reload_parser = add_command("reload", _reload)
    run_parser.add_argument(
        "--run-id", help="a rerun under the same id keeps its finished tables"
    )
    for load_parser in (run_parser, reload_parser):
        _add_dump_arguments(load_parser)
        _add_target_arguments(load_parser)

    silver_parser = add_command("silver", _silver)
    _add_dump_arguments(silver_parser)
    _add_silver_arguments(silver_parser)

    gold_parser = add_command("gold", _gold)
    _add_silver_arguments(gold_parser)
    gold_parser.add_argument("--gold", required=True, help="folder of the gold layer")
    gold_parser.add_argument("--gold-format", choices=FORMATS, default="csv")
    gold_parser.add_argument(
        "--figures", required=True, help="folder for the figure data"
    )

    seed_parser = add_command("seed", _seed)
    merge_parser = add_command("merge", _merge)
    _add_silver_arguments(seed_parser)
    for incremental_parser in (seed_parser, merge_parser):
        incremental_parser.add_argument(
            "--tables", required=True, help="folder of the merged tables"
        )
    for feed in _FEED_INPUTS:
        merge_parser.add_argument(
            _to_cli_flag(feed), nargs="+", default=[], help="Parquet files or folders"
        )

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", help="folder of the table")
    compact_parser.add_argument(
        "--key", default=KEY, help="its key column (default: %(default)s)"
    )
    compact_parser.add_argument(
        "--min-changes", type=int, default=1, help="do nothing with fewer changes"
    )

    _add_stream_subparsers(add_command("stream", _stream))

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=queries.get_queries_by_name(), metavar="NAME", help="see: list"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder in which the result replaces the table NAME"
    )
    query_parser.add_argument("--format", choices=FORMATS, default="parquet")

    add_command("list", _list)
    return parser


def _add_stream_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, inputs in _STREAM_JOB_INPUTS.items():
        job_parser = subparsers.add_parser(
            job.__name__, help=_get_docstring_summary(job)
        )
        job_parser.set_defaults(job=job)
        for name in inputs:
            if name in _FEED_INPUTS:
                job_parser.add_argument(
                    _to_cli_flag(name), required=True, help="inbox folder"
                )
            else:
                _add_silver_arguments(job_parser)
        job_parser.add_argument(
            "--output", required=True, help="folder of the job's table"
        )
        job_parser.add_argument(
            "--checkpoint", required=True, help="folder to resume from"
        )
        job_parser.add_argument(
            "--interval", help="such as '1 minute' (default: stop when caught up)"
        )
        job_parser.add_argument(
            "--batch-bytes", type=int, help="most bytes of a feed in one batch"
        )
        job_parser.add_argument(
            "--partitions", type=int, help="state partitions of a new checkpoint"
        )


def _add_dump_arguments(parser: ArgumentParser) -> None:
    for table in DATASETS:
        parser.add_argument(
            _to_cli_flag(table), required=True, help=f"delimited {table} files"
        )
    parser.add_argument(
        "--separator", default=TAB, help="text between fields (default: a tab)"
    )
    parser.add_argument(
        "--layout", choices=LAYOUTS, default="header", help="how fields are found"
    )
    parser.add_argument(
        "--allow-missing", action="store_true", help="a header may lack columns"
    )


def _add_target_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for all layers")
    for layer in ("silver", "gold"):
        parser.add_argument(
            _to_cli_flag(layer),
            help=f"folder of the {layer} layer, if it lies elsewhere",
        )
    for table in DATASETS:
        parser.add_argument(
            _to_cli_flag(f"{table}_collection"), default=table, help="its name"
        )
    parser.add_argument(
        "--document-format", help="connector of a document store (default: JSON)"
    )
    _add_key_value_argument(parser, "--document-option", "option of that connector")


def _add_silver_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--silver", required=True, help="folder of the silver layer")
    parser.add_argument("--silver-format", choices=FORMATS, default="parquet")
    _add_key_value_argument(
        parser, "--silver-option", "option of Spark's reader and writer"
    )


def _add_key_value_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
