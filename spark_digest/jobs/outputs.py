"""The three Parquet tables that the main jobs write: summaries, keywords and scored sentences."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spark_digest.operators.keywords import explode_keywords
from spark_digest.operators.summaries import explode_scored_sentences
from spark_digest.plans.concurrency import run_concurrently
from spark_digest.plans.lineage import Stage
from spark_digest.sources import filesystem

OUTPUTS = ("summaries", "keywords", "sentences")


def require_no_existing_output(spark: SparkSession, output_folder: str) -> None:
    """Raise ``FileExistsError`` if the folder already contains output, to avoid overwriting it."""
    for name in OUTPUTS:
        if filesystem.exists(spark, f"{output_folder}/{name}"):
            raise FileExistsError(
                f"{output_folder} already holds {name}; name a new output folder"
            )


def write_outputs(
    digests: DataFrame,
    key: str,
    build_summaries: Callable[[DataFrame], DataFrame],
    output_folder: str,
) -> DataFrame:
    """Materialize the digests once and write each table, reading only the columns it needs.

    Returns:
        The output of ``build_summaries``, read back from the written table.
    """
    spark = digests.sparkSession
    require_no_existing_output(spark, output_folder)
    with Stage.write(digests.drop("n_all", "kept_ids")) as stage:
        tables = {
            "summaries": build_summaries(stage.rows),
            "keywords": explode_keywords(stage.rows, [key]),
            "sentences": explode_scored_sentences(stage.rows, [key]),
        }
        run_concurrently(
            lambda name: tables[name].write.parquet(f"{output_folder}/{name}"),
            OUTPUTS,
            spark,
        )
    summaries_path = filesystem.escape_glob(f"{output_folder}/summaries")
    return spark.read.schema(tables["summaries"].schema).parquet(summaries_path)
