"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.clients import HttpModel
from tillhouse.models.hosted import HostedEmbedder, HostedGenerator
from tillhouse.plans import answers, audits, flow, incremental, indexes, layers, upkeep
from tillhouse.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA, SILVER_SCHEMA
from tillhouse.search.index import DEFAULT_K
from tillhouse.sources.bronze import (
    compact_bronze,
    read_bronze,
    list_retired_bronze_paths,
)
from tillhouse.sources.indexes import load_index
from tillhouse.sources.tables import PARQUET, read_table
from tillhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tillhouse.sources.versions import VersionLog
from tillhouse.streaming import totals
from tillhouse.streaming.answers import (
    answer_stream,
    read_request_stream,
    start_index_stream,
)
from tillhouse.streaming.ingest import ingest, ingest_deduplicated, ingest_silver
from tillhouse.streaming.runs import RunConfig, await_all
from tillhouse.streaming.sessions import start_sessions_stream

Arguments = argparse.Namespace


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Publish a table of typed records as JSON messages."""
    flow.publish(read_table(spark, given.records), given.topic)


def _ingest(spark: SparkSession, given: Arguments) -> None:
    """Stream the topic into bronze."""
    run_config = RunConfig(given.start, given.available_now)
    ingest(
        spark, given.topic, given.bronze, run_config, table_format=given.format
    ).awaitTermination()


def _ingest_silver(spark: SparkSession, given: Arguments) -> None:
    """Stream the topic directly into silver and a quarantine table."""
    run_config = RunConfig(given.start, given.available_now)
    await_all(
        ingest_silver(
            spark, given.topic, given.silver, given.quarantine, run_config, given.format
        )
    )


def _init_gold(spark: SparkSession, given: Arguments) -> None:
    """Initialize the gold totals from silver so that `track gold` can update them incrementally."""
    silver_df = read_table(spark, given.silver, SILVER_SCHEMA, given.format)
    incremental.build_totals(silver_df, given.path, ["category"])


def _track(spark: SparkSession, given: Arguments) -> None:
    """Stream updates from the topic into a table or the index."""
    run_config = RunConfig(given.start, given.available_now)
    _TRACKERS[given.what](spark, given.topic, given.path, run_config).awaitTermination()


def _list_retired_paths(spark: SparkSession, given: Arguments) -> None:
    """Print the files and directories that a table or index no longer references."""
    for path in VersionLog(
        spark, given.path
    ).retired_folders() + list_retired_bronze_paths(spark, given.path):
        print(path)


def _compact(spark: SparkSession, given: Arguments) -> None:
    """Compact small files in bronze and print the retired paths."""
    for path in compact_bronze(spark, given.bronze, table_format=given.format):
        print(path)


def _catch_up(spark: SparkSession, given: Arguments) -> None:
    """Backfill bronze with missing messages from the topic."""
    upkeep.catch_up_bronze(spark, given.topic, given.bronze, given.format)


def _erase(spark: SparkSession, given: Arguments) -> None:
    """Erase buyers last active before the cutoff date and print the retired files that must be deleted."""
    for path in upkeep.erase_inactive_buyers(
        spark, _build_layers(given), given.cut_off, _build_embedder(given)
    ):
        print(path)


def _rebuild_tables(spark: SparkSession, given: Arguments) -> None:
    """Rebuild silver and gold from bronze."""
    layers.rebuild_silver(spark, given.bronze, given.silver, given.format)
    layers.rebuild_gold(spark, given.silver, given.gold, given.format)


def _rebuild_index(spark: SparkSession, given: Arguments) -> None:
    """Rebuild the index from gold."""
    layers.rebuild_index(
        spark, given.gold, given.index, given.format, _build_embedder(given)
    )


def _refresh(spark: SparkSession, given: Arguments) -> None:
    """Run the daily full refresh of silver, gold and the index."""
    layers.refresh(spark, _build_layers(given), _build_embedder(given))


def _load_silver(spark: SparkSession, given: Arguments) -> None:
    """Incrementally load a table of messages into silver, skipping those already loaded."""
    incremental.load_silver(
        read_table(spark, given.messages, MESSAGE_SCHEMA), given.silver, given.format
    )


def _backfill(spark: SparkSession, given: Arguments) -> None:
    """Rebuild a date range in silver from bronze."""
    bronze_df = read_bronze(spark, given.bronze, table_format=given.format)
    incremental.backfill_silver(
        bronze_df, given.silver, given.first, given.last, given.format
    )


def _reconcile(spark: SparkSession, given: Arguments) -> None:
    """Print row counts and sales totals per layer; fail if they don't reconcile."""
    audits.reconcile(spark, given.topic, _build_layers(given)).show(truncate=False)


def _replace_index(spark: SparkSession, given: Arguments) -> None:
    """Overwrite the index from a table with doc_id and text columns."""
    indexes.replace_index(
        read_table(spark, given.texts), given.index, _build_embedder(given)
    )


def _merge_index(spark: SparkSession, given: Arguments) -> None:
    """Update the index like replace-index, but embed only new and changed documents."""
    indexes.merge_index(
        read_table(spark, given.texts), given.index, _build_embedder(given)
    )


def _show_status(spark: SparkSession, given: Arguments) -> None:
    """Print index metadata and the searchable entry count; fail if the index can't be searched."""
    index = load_index(spark, given.index)
    metadata = {"model": index.model, "dimension": index.dimension}
    print(json.dumps(metadata | {"searchable": index.searchable().count()}))


def _ask(spark: SparkSession, given: Arguments) -> None:
    """Print the answer to one question."""
    print(_build_answerer(given).ask(spark, given.question))


def _answer(spark: SparkSession, given: Arguments) -> None:
    """Answer a table of requests."""
    requests_df = read_table(spark, given.requests, REQUEST_SCHEMA)
    answers.answer_requests(requests_df, _build_answerer(given), given.answers)


def _answer_stream(spark: SparkSession, given: Arguments) -> None:
    """Stream request files from a directory and answer them as they arrive."""
    run_config = RunConfig(available_now=given.available_now)
    requests_df = read_request_stream(spark, given.requests)
    answer_stream(
        requests_df, _build_answerer(given), given.answers, run_config
    ).awaitTermination()


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """Run a predefined query on a directory of input tables and show or write the result."""
    result_df = given.query(spark, given.data_dir)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show()


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"tillhouse.queries.{module_name}"), function_name)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"tillhouse.queries has no {name}") from None


def _parse_topic(address: str) -> Topic:
    parsed_url = urlsplit(address)
    if parsed_url.scheme != "kafka":
        return FolderTopic(address)
    return KafkaTopic(parsed_url.netloc, parsed_url.path.strip("/") or KafkaTopic.name)


def _build_layers(given: Arguments) -> layers.Layers:
    return layers.Layers(
        given.bronze, given.silver, given.gold, given.index, given.format
    )


def _get_concurrency_options(given: Arguments) -> dict[str, int | None]:
    return {"tasks": given.tasks, "calls_per_task": given.calls_per_task}


def _build_embedder(given: Arguments) -> HostedEmbedder | None:
    if not given.embedder:
        return None
    url, model, dimension = given.embedder
    service = HttpModel(url, model, given.key_variable)
    return HostedEmbedder(
        service.embedding_client,
        model,
        int(dimension),
        **_get_concurrency_options(given),
    )


def _build_answerer(given: Arguments) -> answers.Answerer:
    generator = None
    if given.generator:
        service = HttpModel(*given.generator, given.key_variable)
        generator = HostedGenerator(
            service.language_client, **_get_concurrency_options(given)
        )
    return answers.Answerer(given.index, given.k, _build_embedder(given), generator)


_TRACKERS = {
    "gold": totals.start_gold_stream,
    "hourly-sales": totals.start_hourly_sales_stream,
    "violations": totals.start_violations_stream,
    "frequent-products": totals.start_frequent_products_stream,
    "first-sightings": ingest_deduplicated,
    "sessions": start_sessions_stream,
    "index": start_index_stream,
}

# argparse options for each argument. Unlisted arguments are plain strings (paths or text).
_ARGUMENTS = {
    "topic": {
        "type": _parse_topic,
        "help": "kafka://HOST:PORT/NAME, or a folder of message files",
    },
    "what": {"choices": _TRACKERS},
    "query": {
        "type": _resolve_query,
        "help": "MODULE.NAME, such as sales.top_products",
    },
    "first": {"type": date.fromisoformat},
    "last": {"type": date.fromisoformat},
    "cut_off": {"type": date.fromisoformat},
    "--start": {"choices": ["latest", "earliest"], "default": "latest"},
    "--available-now": {"action": "store_true", "help": "stop after catching up"},
    "--format": {"default": PARQUET, "help": "Spark format of bronze, silver and gold"},
    "--k": {
        "type": int,
        "default": DEFAULT_K,
        "help": "texts to retrieve per question",
    },
    "--embedder": {"nargs": 3, "metavar": ("URL", "MODEL", "DIMENSION")},
    "--generator": {"nargs": 2, "metavar": ("URL", "MODEL")},
    "--key-variable": {"help": "environment variable with the models' access key"},
    "--tasks": {
        "type": int,
        "help": "tasks that call a model; by default the shuffle partitions",
    },
    "--calls-per-task": {"type": int, "default": HostedEmbedder.calls_per_task},
}
_EMBEDDING_OPTIONS = "--embedder --key-variable --tasks --calls-per-task"
_ANSWERING_OPTIONS = f"--k --generator {_EMBEDDING_OPTIONS}"
_COMMANDS = {
    "publish": (_publish, "records topic"),
    "ingest": (_ingest, "topic bronze --start --available-now --format"),
    "ingest-silver": (
        _ingest_silver,
        "topic silver quarantine --start --available-now --format",
    ),
    "start-gold": (_init_gold, "silver path --format"),
    "track": (_track, "what topic path --start --available-now"),
    "retired": (_list_retired_paths, "path"),
    "compact": (_compact, "bronze --format"),
    "catch-up": (_catch_up, "topic bronze --format"),
    "erase": (
        _erase,
        f"bronze silver gold index cut_off --format {_EMBEDDING_OPTIONS}",
    ),
    "tables": (_rebuild_tables, "bronze silver gold --format"),
    "index": (_rebuild_index, f"gold index --format {_EMBEDDING_OPTIONS}"),
    "refresh": (_refresh, f"bronze silver gold index --format {_EMBEDDING_OPTIONS}"),
    "load-silver": (_load_silver, "messages silver --format"),
    "backfill": (_backfill, "bronze silver first last --format"),
    "reconcile": (_reconcile, "topic bronze silver gold index --format"),
    "replace-index": (_replace_index, f"texts index {_EMBEDDING_OPTIONS}"),
    "merge-index": (_merge_index, f"texts index {_EMBEDDING_OPTIONS}"),
    "status": (_show_status, "index"),
    "ask": (_ask, f"index question {_ANSWERING_OPTIONS}"),
    "answer": (_answer, f"requests index answers {_ANSWERING_OPTIONS}"),
    "answer-stream": (
        _answer_stream,
        f"requests index answers --available-now {_ANSWERING_OPTIONS}",
    ),
    "query": (_run_query, "query data_dir --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the command. Session settings come from Spark's own configuration."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS.get(arg_name, {}))
    args = parser.parse_args(argv)
    args.job(SparkSession.builder.appName("tillhouse").getOrCreate(), args)
