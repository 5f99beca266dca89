"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics.kpis import headline_kpis
from carelake.plans.answering_job import (
    encode_questions,
    index_folder,
    build_indexed_retriever,
    run_answering,
    search_folder,
)
from carelake.plans.cleaning_job import (
    CLEANED_EVENTS,
    CLEANED_VISITS,
    EVENTS_FILE,
    VISITS_FILE,
    run_cleaning,
)
from carelake.plans.daily_job import run_daily
from carelake.plans.delivery_job import load_delivery
from carelake.plans.status_page import publish_status_page
from carelake.plans.warehouse_build import build_warehouse, table_inventory
from carelake.retrieval.encoders import DEFAULT_ENCODER, Encoder
from carelake.retrieval.evaluation import run_scorecard
from carelake.retrieval.pretrained import sentence_encoder, spacy_lemmatiser
from carelake.retrieval.terms import Lexicon
from carelake.session import get_session
from carelake.sources.csv_files import read_visits
from carelake.sources.documents import read_documents
from carelake.sources.json_files import read_events
from carelake.sources.tables import read_required_table, write_parquet
from carelake.warehouse.kpis import backfill
from carelake.warehouse.loads import append_event_facts, merge_visit_facts
from carelake.warehouse.repair import repair_visit_facts
from carelake.warehouse.tables import Warehouse

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder with atenciones.csv, clientes.csv and eventos_app.json",
    },
    "--cleaned": {
        "required": True,
        "help": "folder of the cleaned tables and the quality report",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--strict": {
        "action": "store_true",
        "help": "stop at an unreadable time instead of storing null",
    },
    "--discover-fields": {
        "action": "store_true",
        "help": "keep whichever fields the event files have",
    },
    "--date": {"required": True, "type": date.fromisoformat, "help": "the run date"},
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first date to refresh",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the last date to refresh",
    },
    "--name": {
        "help": "name under which progress is recorded (default: the date range)"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the reports' moment, in UTC (default: now)",
    },
    "--documents": {"required": True, "help": "folder of Markdown files"},
    "--lexicon": {
        "help": "Parquet table of word forms and term lists (default: plain words and no lists)"
    },
    "--index": {"required": True, "help": "folder of the stored index"},
    "--pretrained": {
        "action": "store_true",
        "help": "use the pretrained encoder and lemmatiser",
    },
    "--questions": {"required": True, "help": "Parquet table of questions"},
    "--chunks": {
        "type": int,
        "default": 3,
        "help": "how many chunks to return for each text (default: 3)",
    },
    "--output": {"required": True, "help": "folder for the result of each question"},
}
_INDEX_OPTIONS = ("--documents", "--lexicon", "--index", "--pretrained")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary, if it has one."""
    commands = {
        "clean": (_run_clean, "--input", "--cleaned", "--strict", "--discover-fields"),
        "kpis": (_run_kpis, "--cleaned"),
        "daily": (
            _daily,
            "--date",
            "--input",
            "--cleaned",
            "--warehouse",
            "--strict",
            "--discover-fields",
        ),
        "load": (_run_load, "--input", "--cleaned", "--warehouse", "--strict"),
        "build": (_run_build, "--input", "--warehouse", "--as-of"),
        "merge": (_merge, "--cleaned", "--warehouse"),
        "repair": (_run_repair, "--warehouse"),
        "backfill": (_run_backfill, "--warehouse", "--first", "--last", "--name"),
        "status-page": (_run_status_page, "--cleaned", "--documents"),
        "index": (_run_index, *_INDEX_OPTIONS),
        "search": (_run_search, *_INDEX_OPTIONS, "--questions", "--output", "--chunks"),
        "answer": (_run_answer, *_INDEX_OPTIONS, "--questions", "--output"),
        "scorecard": (_run_scorecard, *_INDEX_OPTIONS, "--questions", "--output"),
    }
    parser = argparse.ArgumentParser(prog="carelake")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, *flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("carelake").setLevel(logging.INFO)
    summary_df = options.job(get_session(), options)
    if summary_df is not None:
        summary_df.show(truncate=False)


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean a delivery and write its quality report."""
    return run_cleaning(
        spark, options.input, options.cleaned, options.strict, options.discover_fields
    )


def _run_kpis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the headline KPIs for the cleaned visits."""
    return headline_kpis(
        read_required_table(spark, f"{options.cleaned}/{CLEANED_VISITS}")
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a delivery, reload staging and the visit facts, and upsert the run date's total."""
    cleaning_kwargs = {
        "strict": options.strict,
        "discover_fields": options.discover_fields,
    }
    run_daily(
        Warehouse(spark, options.warehouse),
        options.date,
        options.input,
        options.cleaned,
        **cleaning_kwargs,
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean a delivery, load it incrementally into the fact tables, and refresh the totals for affected dates."""
    dates_df = load_delivery(
        Warehouse(spark, options.warehouse),
        options.input,
        options.cleaned,
        options.strict,
    )
    return dates_df.filter("changed").orderBy("fecha")


def _run_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the warehouse and its standard reports from a delivery."""
    visits_df = read_visits(spark, f"{options.input}/{VISITS_FILE}")
    events_df = read_events(spark, f"{options.input}/{EVENTS_FILE}")
    return table_inventory(
        build_warehouse(
            Warehouse(spark, options.warehouse), visits_df, events_df, options.as_of
        )
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a cleaned delivery into the existing visit and event facts."""
    warehouse = Warehouse(spark, options.warehouse)
    merge_visit_facts(
        warehouse, read_required_table(spark, f"{options.cleaned}/{CLEANED_VISITS}")
    )
    append_event_facts(
        warehouse, read_required_table(spark, f"{options.cleaned}/{CLEANED_EVENTS}")
    )


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate the visit fact table."""
    repair_visit_facts(Warehouse(spark, options.warehouse))


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the daily totals for a date range, resuming if a previous run was interrupted."""
    warehouse = Warehouse(spark, options.warehouse)
    backfill(
        warehouse,
        warehouse.visit_facts.read(),
        options.first,
        options.last,
        options.name,
    )


def _run_status_page(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a cleaning run's metrics as a status page in the document folder."""
    publish_status_page(spark, options.cleaned, options.documents)


def _run_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build or refresh the index of a document folder."""
    lexicon, encoder = _load_lexicon_and_encoder(spark, options)
    return (
        index_folder(spark, options.documents, lexicon, options.index, encoder)
        .groupBy("outcome")
        .count()
    )


def _run_search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retrieve the nearest chunks from a document folder for each query in a table."""
    lexicon, encoder = _load_lexicon_and_encoder(spark, options)
    queries_df = spark.read.parquet(options.questions)
    results_df = search_folder(
        options.documents,
        queries_df,
        options.chunks,
        options.index,
        encoder,
        lexicon.lemmatise,
    )
    write_parquet(results_df, options.output)


def _run_answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer a table of questions from a document folder."""
    lexicon, encoder = _load_lexicon_and_encoder(spark, options)
    documents_df = read_documents(spark, options.documents)
    questions_df = spark.read.parquet(options.questions)
    answers_df = run_answering(
        documents_df, questions_df, lexicon, options.index, options.output, encoder
    )
    return answers_df.groupBy("status").count()


def _run_scorecard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate retrieval over a document folder against a table of labelled questions."""
    lexicon, encoder = _load_lexicon_and_encoder(spark, options)
    retriever = build_indexed_retriever(
        read_documents(spark, options.documents), lexicon, options.index, encoder
    )
    return run_scorecard(
        retriever,
        encode_questions(spark.read.parquet(options.questions), encoder),
        options.output,
    )


def _load_lexicon_and_encoder(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Lexicon, Encoder]:
    lemmatise, encoder = (
        (spacy_lemmatiser(), sentence_encoder())
        if options.pretrained
        else (None, DEFAULT_ENCODER)
    )
    if options.lexicon:
        return (
            Lexicon.from_table(spark.read.parquet(options.lexicon), lemmatise),
            encoder,
        )
    return Lexicon.without_terms(spark, lemmatise), encoder
