"""Command-line interface with one subcommand per job and options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketloom import reporting
from basketloom.jobs import (
    basket_features,
    classification,
    clustering,
    purchase_model,
    recommender,
    replay,
    segmentation,
    word_count,
)
from basketloom.plans.catalog import QUERIES
from basketloom.session import build_session
from basketloom.sources.streams import LineSource, MessageSource
from basketloom.streaming import ingest, lines, order_counts, upserts


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    return QUERIES[name](spark, data_dir)


JOBS: dict[str, Callable] = {
    "query": run_query,
    "recommend": recommender.recommend_items,
    "load-export": recommender.load_export,
    "store-ratings": recommender.store_ratings,
    "merge-export": recommender.merge_export,
    "refresh-neighbors": recommender.refresh_neighbors,
    "basket-features": basket_features.build_features,
    "product-records": basket_features.rebuild_product_records,
    "training-set": purchase_model.build_training_set,
    "purchase-model": purchase_model.train_and_assess,
    "compare-penalties": purchase_model.compare_penalties,
    "compare-feature-sets": purchase_model.compare_feature_sets,
    "next-basket": purchase_model.predict_next_basket,
    "word-count": word_count.count_words,
    "segment": segmentation.segment_text,
    "segment-column": segmentation.add_index_terms,
    "assess-segmenters": segmentation.assess_segmenters,
    "classify": classification.classify_hashed,
    "cross-validate": classification.cross_validate,
    "train-classifier": classification.train_classifier,
    "label-news": classification.label_unsegmented,
    "cluster": clustering.cluster_hashed,
    "cluster-centres": clustering.hashed_centres,
    "train-clusters": clustering.train_clusters,
    "assign-clusters": clustering.assign_to_clusters,
    "replay": replay.replay_unread,
    "repair-orders": ingest.repair_orders,
    "stream-word-totals": lines.running_word_count,
    "stream-batch-words": lines.batch_word_counts,
    "stream-sliding-words": lines.sliding_word_counts,
    "stream-frequent-words": lines.frequent_words,
    "stream-watch-words": lines.watch_words,
    "stream-classify": lines.classify_lines,
    "stream-weekdays": order_counts.weekday_counts,
    "stream-weekdays-resumed": order_counts.resumed_weekday_counts,
    "stream-sliding-weekdays": order_counts.sliding_weekday_counts,
    "stream-hours": order_counts.event_time_hour_counts,
    "stream-batch-messages": order_counts.batch_message_counts,
    "stream-order-repeats": order_counts.sliding_order_repeats,
    "stream-ledger": order_counts.offset_ledger,
    "stream-ingest": ingest.ingest_orders,
    "stream-ingest-strict": ingest.ingest_orders_strictly,
    "stream-upsert": upserts.upsert_orders,
    "stream-user-gaps": upserts.user_order_gaps,
    "stream-product-features": upserts.product_features,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="basketloom")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command, help=summary, description=description
        )
        for name, param_type, default in _get_cli_parameters(job):
            _add_option(
                subparser,
                name,
                param_type,
                default,
                choices=QUERIES if (job, name) == (run_query, "name") else None,
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then save or display its result tables."""
    job = JOBS[args.job]
    result = job(
        spark,
        **{
            name: _get_argument_value(args, name, param_type)
            for name, param_type, _ in _get_cli_parameters(job)
        },
    )
    if result is None:
        return
    tables = {"": result} if isinstance(result, DataFrame) else result._asdict()
    for name, table in tables.items():
        if args.save:
            table.write.parquet(f"{args.save}/{name}")
        else:
            reporting.show(f"Result {name}".strip(), table)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(f"basketloom {args.job}", args.master, spark_conf) as spark:
        run(spark, args)


def _get_cli_parameters(job: Callable) -> list[tuple[str, type, object]]:
    """Return the name, type and default of each job parameter that can be set from the CLI."""
    hints = typing.get_type_hints(job)
    parameters = []
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = next(iter(typing.get_args(hints[name])), hints[name])
        if param_type in (str, int, float, bool, LineSource, MessageSource):
            parameters.append((name, param_type, parameter.default))
    return parameters


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    param_type: type,
    default: object,
    choices=None,
) -> None:
    flag = "--" + name.replace("_", "-")
    if param_type is LineSource:
        parser.add_argument(flag, required=True, help="socket://HOST:PORT, or a path")
        parser.add_argument(
            "--file-format", default="parquet", choices=["parquet", "text"]
        )
        parser.add_argument("--max-files", type=int, help="files per micro-batch")
    elif param_type is MessageSource:
        parser.add_argument(
            flag, required=True, help="kafka://BROKER[,BROKER], or a path"
        )
        parser.add_argument("--topics", nargs="+", default=(), help="default: all")
        parser.add_argument("--group-id")
        parser.add_argument(
            "--starting-offsets",
            default="earliest",
            help="earliest, latest or JSON; brokers only",
        )
        parser.add_argument("--max-files", type=int, help="files per micro-batch")
        parser.add_argument(
            "--max-offsets", type=int, help="messages per micro-batch; brokers only"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            flag, type=param_type, required=True, choices=choices, metavar=name.upper()
        )
    else:
        parser.add_argument(
            flag, type=param_type, default=default, help="default: %(default)s"
        )
    if name == "interval":
        parser.add_argument(
            "--drain",
            dest=name,
            action="store_const",
            const=None,
            help="end with the source",
        )


def _get_argument_value(
    args: argparse.Namespace, name: str, param_type: type
) -> object:
    value = getattr(args, name)
    if param_type is LineSource:
        return LineSource(value, args.file_format, args.max_files)
    if param_type is MessageSource:
        batch_limits = args.max_files, args.max_offsets
        return MessageSource(
            value, args.topics, args.group_id, args.starting_offsets, *batch_limits
        )
    return value
