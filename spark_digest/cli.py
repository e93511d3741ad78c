"""Command-line interface: ``python -m spark_digest <command>``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spark_digest.jobs.folder_summaries import summarize_folder
from spark_digest.jobs.table_summaries import summarize_table
from spark_digest.jobs.training import (
    MissingInputError,
    load_or_train,
    train_idf_model,
    write_vocabulary_report,
)
from spark_digest.model import (
    DEFAULT_SETTINGS,
    SPLITTERS,
    UNICODE_SETTINGS,
    IdfModel,
    Lexicon,
)
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO, PENALTIES
from spark_digest.operators.training import DEFAULT_VOCAB_SIZE, TrainingOptions
from spark_digest.sources.filesystem import escape_glob
from spark_digest.sources.model_store import load_model
from spark_digest.sources.word_lists import read_lemma_forms, read_stop_words
from spark_digest.streaming.folder_summaries import FolderSummaries


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. ``@file`` expands to the arguments in that file, one per line."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spark_digest").setLevel(logging.INFO)
    spark = spark or SparkSession.builder.appName(parser.prog).getOrCreate()
    try:
        arguments.run(spark, arguments)
    except (
        FileNotFoundError,
        MissingInputError,
        FileExistsError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _train(spark: SparkSession, arguments: Namespace) -> None:
    """Learn a model from a folder of text files, save it as a new version and print its path."""
    options = TrainingOptions(arguments.vocab_size)
    lexicon = _lexicon(spark, arguments)
    print(
        train_idf_model(
            spark, arguments.corpus, arguments.models, lexicon, options
        ).path
    )


def _export_vocabulary(spark: SparkSession, arguments: Namespace) -> None:
    """Write a saved model's ids, lemmas and weights, most frequent lemma first."""
    write_vocabulary_report(
        load_model(spark, arguments.model), arguments.output, arguments.format
    )


def _summarize_folder(spark: SparkSession, arguments: Namespace) -> None:
    """Write the summaries, keywords and scored sentences of a folder's .txt files."""
    model = _model(spark, arguments)
    summarize_folder(
        spark,
        arguments.input,
        model,
        arguments.output,
        arguments.ratio,
        arguments.penalty,
    )


def _summarize_table(spark: SparkSession, arguments: Namespace) -> None:
    """Write the summaries, keywords and scored sentences of a Parquet table of doc_id and text."""
    documents = spark.read.parquet(escape_glob(arguments.input))
    model = _model(spark, arguments)
    summarize_table(
        documents, model, arguments.output, arguments.ratio, arguments.penalty
    )


def _watch(spark: SparkSession, arguments: Namespace) -> None:
    """Summarize the .txt files that have arrived in a folder since the last run."""
    model = load_model(spark, arguments.model)
    job = FolderSummaries(spark, arguments.output, model, arguments.ratio)
    job.watch(arguments.input, arguments.pause)


def _model(spark: SparkSession, arguments: Namespace) -> IdfModel:
    return load_or_train(
        spark,
        arguments.model,
        arguments.corpus,
        arguments.models,
        _lexicon(spark, arguments),
        TrainingOptions(arguments.vocab_size),
    ).model


def _lexicon(spark: SparkSession, arguments: Namespace) -> Lexicon:
    lexicon = Lexicon.english(spark)
    if arguments.stop_words:
        lexicon = replace(
            lexicon, stop_words=read_stop_words(spark, arguments.stop_words)
        )
    if arguments.lemma_forms:
        lexicon = replace(
            lexicon, lemma_forms=read_lemma_forms(spark, arguments.lemma_forms)
        )
    if arguments.no_lemmas:
        empty_forms = spark.createDataFrame([], "form string, lemma string")
        lexicon = replace(lexicon, lemma_forms=empty_forms)
    settings = UNICODE_SETTINGS if arguments.unicode else DEFAULT_SETTINGS
    return replace(lexicon, settings=replace(settings, splitter=arguments.splitter))


def _parse_ratio(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError("must lie between 0 and 1")
    return float(text)


def _build_parser() -> ArgumentParser:
    training = ArgumentParser(add_help=False)
    training.add_argument(
        "--stop-words", help="a file with a word per line (default: English)"
    )
    lemma_group = training.add_mutually_exclusive_group()
    lemma_group.add_argument(
        "--lemma-forms",
        help="a file with a form, a tab and its lemma per line (default: derived from the corpus)",
    )
    lemma_group.add_argument(
        "--no-lemmas", action="store_true", help="count all word forms apart"
    )
    training.add_argument(
        "--splitter",
        choices=SPLITTERS,
        default=SPLITTERS[0],
        help="quoted keeps quotations whole and list numbers with their items",
    )
    training.add_argument("--vocab-size", type=int, default=DEFAULT_VOCAB_SIZE)
    training.add_argument(
        "--unicode", action="store_true", help="keep non-ASCII letters in words"
    )

    scoring = ArgumentParser(add_help=False)
    scoring.add_argument("--input", required=True)
    scoring.add_argument("--output", required=True)
    scoring.add_argument(
        "--ratio",
        type=_parse_ratio,
        default=DEFAULT_REDUCTION_RATIO,
        help="share of sentences to remove",
    )

    batch = ArgumentParser(add_help=False, parents=[scoring, training])
    batch.add_argument("--penalty", choices=PENALTIES, default=PENALTIES[0])
    batch.add_argument("--model", help="the saved model to use")
    batch.add_argument("--corpus", help="without --model, the folder to train on")
    batch.add_argument("--models", help="where to save a model trained on --corpus")

    parser = ArgumentParser(prog="spark-digest", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, parent: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    train = add_command("train", _train, training)
    train.add_argument("--corpus", required=True, help="the folder to train on")
    train.add_argument(
        "--models", required=True, help="the folder that holds the model versions"
    )
    report = add_command(
        "vocabulary", _export_vocabulary, ArgumentParser(add_help=False)
    )
    report.add_argument("--model", required=True, help="the saved model to report on")
    report.add_argument("--output", required=True)
    report.add_argument("--format", choices=("csv", "json", "parquet"), default="csv")
    add_command("summarize-folder", _summarize_folder, batch)
    add_command("summarize-table", _summarize_table, batch)
    watch = add_command("watch", _watch, scoring)
    watch.add_argument("--model", required=True, help="the saved model to use")
    watch.add_argument(
        "--pause", type=float, help="keep running; the seconds between two looks"
    )
    return parser
