"""The command line: one subcommand per job, for a scheduler or ``spark-submit`` to call."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carestrata.domain import EXTRACT_DATE
from carestrata.merges.mart import last_complete_day
from carestrata.plans.assistant import answer_questions
from carestrata.plans.erasure import get_deleted_patients, erase_patients
from carestrata.plans.guidelines import refresh_index, upsert_index
from carestrata.plans.load import load_raw
from carestrata.plans.refresh import Outcome, refresh_warehouse
from carestrata.plans.release import build_release
from carestrata.plans.runs import SUCCEEDED
from carestrata.plans.upkeep import MERGE_JOBS, STREAMS, start_stream
from carestrata.plans.views import publish_models, publish_views
from carestrata.privacy.profiles import CLINICAL, PROFILES
from carestrata.privacy.scrubber import Scrubber
from carestrata.privacy.tagger import NameTagger, marked_texts
from carestrata.retrieval.answers import (
    INSTALMENT_ROWS,
    forget_failures,
    quote_guideline,
)
from carestrata.retrieval.collection import DEFAULT_COLLECTION, Collection
from carestrata.retrieval.embedding import DEFAULT_EMBEDDER
from carestrata.retrieval.search import TEXT_SEARCH_RECALL
from carestrata.session import build_session
from carestrata.sources.documents import read_pages
from carestrata.sources.feeds import read_source
from carestrata.sources.stored import StoredTable, list_stored_tables
from carestrata.warehouse.catalog import Extract, Warehouse
from carestrata.warehouse.models import LAYERS

QUERY_PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "reports",
    "serving",
    "privacy",
    "retrieval",
    "merges",
    "streaming",
    "learning",
)
MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = (
        importlib.import_module(f"carestrata.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job records a failure."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    result = options.job(SparkSession.getActiveSession() or build_session(), options)
    report = result.report if isinstance(result, Outcome) else result
    if report is not None:
        report.show(MAX_DISPLAY_ROWS, truncate=60)
    if isinstance(result, Outcome) and result.run.status != SUCCEEDED:
        print(f"run failed: {result.run.reason}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the feeds into the raw tables and reconcile their rows."""
    return load_raw(spark, options.source, options.destination)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Rebuild the warehouse and run every check."""
    return refresh_warehouse(
        spark,
        options.source,
        options.destination,
        options.as_of,
        options.layers,
        resume=options.resume,
        take_over=options.take_over,
        catalog_name=options.catalog_name,
    )


def _release(spark: SparkSession, options: argparse.Namespace) -> Outcome:
    """Build the models one by one, and stop downstream of a failed check."""
    return build_release(
        spark,
        options.source,
        options.destination,
        options.as_of,
        screened=options.screened,
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Chunk and embed a folder of guideline documents into a collection, and index it."""
    pages = read_pages(spark, options.documents, options.extractor)
    job = upsert_index if options.upsert else refresh_index
    report = job(pages, options.destination, options.collection, options.embedder)
    Collection(spark, options.destination, options.collection).update_index(
        options.embedder
    )
    return report


def _tagger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Learn names from the marked questions, and store the tagger in a new folder."""
    marked = marked_texts(read_source(spark, options.source, "questions")).dropna(
        subset="marks"
    )
    NameTagger.train(
        marked, read_source(spark, options.source, "pii_terms"), options.destination
    )


def _answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer the open questions from a stored mart and collection."""
    stored = StoredTable(spark, options.destination)
    if options.retry_failed:
        forget_failures(stored)
    taggers = [NameTagger(spark, options.tagger)] if options.tagger else []
    answers = answer_questions(
        read_source(spark, options.source, "questions"),
        Warehouse(spark, options.warehouse)["patient_context_mart"],
        Collection(spark, options.collections, options.collection),
        Scrubber(read_source(spark, options.source, "pii_terms"), taggers=taggers),
        stored,
        embedder=options.embedder,
        model=options.model,
        profile=PROFILES[options.profile],
        recall=options.recall,
        instalment_rows=options.instalment_rows,
    )
    return answers.groupBy("status").count()


def _erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Erase the patients that the change messages delete, and list old folders left to expire."""
    deleted = get_deleted_patients(
        read_source(spark, options.source, "patient_updates")
    )
    erasure = erase_patients(Warehouse(spark, options.warehouse), deleted, date.today())
    for folder in erasure.folders_to_expire:
        print(f"still to expire: {folder}")
    return erasure.report


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no table under a destination needs any more."""
    for table in list_stored_tables(spark, options.destination):
        for folder in table.unused_folders():
            print(folder)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the changes in a source folder into a stored table, and count its rows."""
    source = Extract(spark, options.source, options.as_of)
    return MERGE_JOBS[options.name](source, options.destination).groupBy().count()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a landing folder."""
    source = Extract(spark, options.source, options.as_of)
    stream = start_stream(
        options.name, source, options.landing, options.destination, options.every
    )
    stream.awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query, and show its first rows or write all of them as Parquet."""
    query = discover_queries()[options.name]
    if "as_of" in inspect.signature(query).parameters:
        query = partial(query, as_of=options.as_of)
    rows = query(spark, options.source)
    return rows.write.parquet(options.output) if options.output else rows


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a SQL statement over the stored models and the reporting views."""
    warehouse = Warehouse(spark, options.warehouse)
    if {"dim_patient", "fact_lab_results"} <= set(publish_models(warehouse)):
        publish_views(warehouse, options.as_of)
    rows = spark.sql(options.statement)
    return rows.write.parquet(options.output) if options.output else rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        job: Callable, *arguments: str, names: Iterable[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for argument in arguments:
            added.add_argument(argument)
        return added

    plug_in = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}

    command(_load, "source", "destination")

    refresh = command(_refresh, "source", "destination")
    refresh.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    refresh.add_argument(
        "--resume", action="store_true", help="continue an unfinished run"
    )
    refresh.add_argument(
        "--take-over", action="store_true", help="replace a run that was killed"
    )
    refresh.add_argument(
        "--catalog-name", help="keep the models and views in Spark's catalog"
    )
    release = command(_release, "source", "destination")
    release.add_argument(
        "--screened", action="store_true", help="quarantine faulty rows first"
    )

    command(_erase, "source", "warehouse")
    command(_unused, "destination")

    merge = command(_merge, "source", "destination", names=MERGE_JOBS)
    merge.add_argument("--as-of", type=date.fromisoformat, default=last_complete_day())
    stream = command(_stream, "source", "landing", "destination", names=STREAMS)
    stream.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    index = command(_index, "documents", "destination")
    index.add_argument("--extractor", **plug_in)
    index.add_argument(
        "--upsert", action="store_true", help="keep the other stored documents"
    )
    command(_tagger, "source", "destination")
    answer = command(_answer, "source", "warehouse", "collections", "destination")
    answer.add_argument("--model", default=quote_guideline, **plug_in)
    answer.add_argument(
        "--tagger", help="the folder of a stored tagger, for unlisted names"
    )
    answer.add_argument("--profile", choices=PROFILES, default=CLINICAL.name)
    answer.add_argument("--recall", type=float, default=TEXT_SEARCH_RECALL)
    answer.add_argument("--instalment-rows", type=int, default=INSTALMENT_ROWS)
    answer.add_argument(
        "--retry-failed", action="store_true", help="ask again where a call failed"
    )
    for embedding in (index, answer):
        embedding.add_argument("--collection", default=DEFAULT_COLLECTION)
        embedding.add_argument("--embedder", default=DEFAULT_EMBEDDER, **plug_in)

    query = command(_query, "source", names=discover_queries())
    query.add_argument("--as-of", type=date.fromisoformat, default=EXTRACT_DATE)
    sql = command(_sql, "warehouse", "statement")
    for reading in (query, sql):
        reading.add_argument("--output", help="a folder that does not exist yet")
    for dated in (refresh, release, stream, sql):
        dated.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    return parser
