"""The command line: load files as tables, run jobs, and score single texts, a table or a live folder."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tamiz.cluster import create_session_builder
from tamiz.errors import InvalidInput, MissingArtifact
from tamiz.models.scorer import Scorer
from tamiz.models.store import ModelStore
from tamiz.operators import decisions
from tamiz.plans.catalog import JOBS
from tamiz.sources.csv_files import read_external_csv
from tamiz.sources.external import READERS
from tamiz.sources.tables import SCHEMAS, Tables, topic_key
from tamiz.streaming.batches import AVAILABLE_NOW_TRIGGER
from tamiz.streaming.state import StateSize
from tamiz.streaming.submissions import start_scoring

EXIT_CHECK_FAILED = 1
EXIT_INVALID_INPUT = 2


def _get_spark_session() -> SparkSession:
    return create_session_builder().getOrCreate()


def _option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _call_job(
    function: Callable[..., DataFrame], *arguments: str, **options: Any
) -> DataFrame:
    try:
        inspect.signature(function).bind(None, *arguments, **options)
    except TypeError as mismatch:
        raise InvalidInput(f"{function.__name__}: {mismatch}") from mismatch
    return function(_get_spark_session(), *arguments, **options)


def _jobs(_: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _load(arguments: argparse.Namespace) -> int:
    """Add a table to a data folder, from files or from the defaults."""
    table = _call_job(READERS[arguments.table], *arguments.path, **dict(arguments.set))
    table.write.parquet(
        Tables(table.sparkSession, arguments.data).path(arguments.table)
    )
    return 0


def _run(arguments: argparse.Namespace) -> int:
    """Run a job. The exit status is 1 if it is a check, such as leakage_gate, and does not pass."""
    options = dict(arguments.set) | (
        {"output_dir": arguments.output} if arguments.output else {}
    )
    result = _call_job(JOBS[arguments.job], arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=80)
    return (
        EXIT_CHECK_FAILED
        if "passed" in result.columns and not result.first().passed
        else 0
    )


def _name(arguments: argparse.Namespace) -> int:
    """Name a topic of the released model. All scoring shows that name from then on; nothing is refitted."""
    store = ModelStore(_get_spark_session(), arguments.artifacts)
    topics = store.released_topics()
    if arguments.topic not in range(topics.model.n_topics):
        raise InvalidInput(
            f"the topics are numbered from 0 to {topics.model.n_topics - 1}"
        )
    store.named_topics(topics, renamed={topic_key(arguments.topic): arguments.name})
    return 0


def _load_scorer(spark: SparkSession, arguments: argparse.Namespace) -> Scorer:
    return ModelStore(spark, arguments.artifacts).scorer(
        tables=arguments.data and Tables(spark, arguments.data)
    )


def _analyse(arguments: argparse.Namespace) -> int:
    """Show what the released models make of some texts."""
    spark = _get_spark_session()
    scorer = _load_scorer(spark, arguments)
    report = decisions.format_for_display(
        scorer.score_texts(spark, arguments.texts), "position", scorer.rival.name
    )
    for position, *fields in sorted(report.collect()):
        print(f"> {arguments.texts[position]}", *filter(None, fields), "", sep="\n")
    return 0


def _score(arguments: argparse.Namespace) -> int:
    """Score a CSV or Parquet table with the released models, keeping its other columns."""
    spark = _get_spark_session()
    scorer = _load_scorer(spark, arguments)
    is_csv = arguments.input.lower().endswith(".csv")
    rows = (
        read_external_csv(spark, arguments.input)
        if is_csv
        else spark.read.parquet(arguments.input)
    )
    scorer.annotate(
        rows, arguments.column, arguments.clean_first, arguments.prefix
    ).write.parquet(arguments.save)
    return 0


def _watch(arguments: argparse.Namespace) -> int:
    """Score the Parquet files of submissions that arrive in a folder, with the released models."""
    spark = _get_spark_session()
    scorer = _load_scorer(spark, arguments)
    arrivals = spark.readStream.schema(SCHEMAS["submissions"]).parquet(
        arguments.incoming
    )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else AVAILABLE_NOW_TRIGGER
    )
    start_scoring(
        arrivals, scorer, arguments.output, trigger, StateSize(arguments.expected_keys)
    ).awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tamiz", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable[[argparse.Namespace], int]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    _, load, run, name, analyse, score, watch = map(
        command, (_jobs, _load, _run, _name, _analyse, _score, _watch)
    )
    load.add_argument("table", choices=READERS)
    load.add_argument(
        "path",
        nargs="*",
        help="the file or folder to read; none for stop_words and sample_sizes",
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--output", help="where the job publishes its tables and models")
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    for with_data in (load, run):
        with_data.add_argument("--data", required=True, help="the data folder")
        with_data.add_argument(
            "--set",
            type=_option,
            action="append",
            default=[],
            metavar="PARAMETER=VALUE",
        )
    for with_models in (name, analyse, score, watch):
        with_models.add_argument(
            "--artifacts", required=True, help="a folder with a release"
        )
    for scoring in (analyse, score, watch):
        scoring.add_argument(
            "--data", help="a data folder whose topic_names table may have been edited"
        )
    name.add_argument("topic", type=int)
    name.add_argument("name")
    analyse.add_argument("texts", nargs="+")
    score.add_argument("input")
    score.add_argument(
        "--column", default="text", help="the column that holds the reviews"
    )
    score.add_argument(
        "--clean-first", action="store_true", help="strip markup before scoring"
    )
    score.add_argument(
        "--prefix",
        default="",
        help="put this before the name of every column that scoring adds",
    )
    score.add_argument("--save", required=True, help="the new Parquet folder to write")
    watch.add_argument(
        "--incoming", required=True, help="the folder that files arrive in"
    )
    watch.add_argument(
        "--output", required=True, help="where records and progress are kept"
    )
    watch.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    watch.add_argument(
        "--expected-keys",
        type=int,
        default=0,
        help="how many submissions the stream will ever see",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tamiz").setLevel(logging.INFO)
    try:
        return arguments.action(arguments)
    except (InvalidInput, MissingArtifact) as problem:
        print(f"tamiz: {problem}", file=sys.stderr)
        return EXIT_INVALID_INPUT
