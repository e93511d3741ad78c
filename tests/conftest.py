import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spark_digest.model import IdfModel, Lexicon
from spark_digest.operators.training import fit_model
from spark_digest.sources.tables import TableReader
from tests.building import WORKED_EXAMPLE, make_documents, make_dataframe
from tests.odd_rows import copy_tables_with_edge_cases

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that exposes hidden time zone and import path dependencies.

    The session time zone is far from UTC, and the session starts outside the repository so Python
    workers cannot import the package from there. Failed tasks are retried, as on a cluster.
    """
    shared_dir = tmp_path_factory.mktemp("shared")
    builder = (
        SparkSession.builder.master("local[3,2]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(shared_dir))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(shared_dir)
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets Spark config values for the duration of one test."""
    changed_keys = []

    def set_value(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_value
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_folder: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder containing the smallest sample tables, with edge-case rows added to each."""
    target_dir = tmp_path_factory.mktemp("tables")
    copy_tables_with_edge_cases(data_folder / "sf0.001", target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def tables(spark: SparkSession, folder: str) -> TableReader:
    return TableReader(spark, folder)


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession) -> Lexicon:
    stop_words = make_dataframe(
        spark, "word string", [("it",), ("is",), ("The",), ("its",), ("don't",)]
    )
    forms = [("mice", "mouse"), ("comets", "comet"), ("rocks", "rock")]
    return Lexicon(
        stop_words, make_dataframe(spark, "form string, lemma string", forms)
    )


@pytest.fixture(scope="session")
def model(spark: SparkSession, lexicon: Lexicon) -> IdfModel:
    """Fit a model on the four documents of the worked example."""
    return fit_model(make_documents(spark, *WORKED_EXAMPLE), lexicon)
