"""Update a model incrementally by adding new counts to those saved with its latest version."""

from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.functions.dates import utc_week
from spark_digest.model import Lexicon
from spark_digest.operators.counting import merge_counts, count_lemmas
from spark_digest.operators.training import DEFAULT_OPTIONS, TrainingOptions, fit_terms
from spark_digest.plans.lineage import Stage
from spark_digest.plans.lookups import Lookup, semi_join_documents
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.sources.model_store import (
    ModelFolder,
    lexicon_tables,
    load_model,
    list_model_versions,
)

# A version's counts are compacted once they have more parts than this.
MAX_COUNT_PARTS = 64

_HISTORY_SCHEMA = "week date, lemma string, vocab_id int, term_count bigint, doc_freq bigint, idf double"


def publish_version(
    new_counts: DataFrame,
    lexicon: Lexicon,
    models_folder: str,
    version: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    line_ids: DataFrame | None = None,
) -> bool:
    """Merge new counts with those of the latest version and publish the result as a new version.

    Only the new counts and weights are written; the lexicon and earlier counts are shared between
    versions. Counts are not capped, so a lemma that enters the vocabulary later retains its earlier
    occurrences. ``line_ids`` optionally records which lines were counted. Version names must be
    published in ascending order.

    Returns:
        Whether a version was written. Republishing an existing version is a no-op.
    """
    spark = new_counts.sparkSession
    versions = list_model_versions(spark, models_folder)
    if version in versions:
        return False
    if versions:
        if version < versions[-1]:
            raise ValueError(
                f"Version {version} would come before the latest, {versions[-1]}"
            )
        latest = ModelFolder.open(spark, f"{models_folder}/{versions[-1]}")
        if not latest.parts("counts") or latest.settings != lexicon.settings:
            raise ValueError(
                f"Version {versions[-1]} has no counts under these text settings"
            )
        new_version = latest.successor(version)
        same_options = latest.options == asdict(options)
    else:
        new_version = ModelFolder.create(spark, models_folder, version)
        same_options = False
        new_version.write(lexicon_tables(lexicon))

    new_version.write({"counts": new_counts, "line_ids": line_ids}, append=True)
    has_fixed_bounds = options.min_df >= 1 and options.max_df is None
    counts = (
        _vocabulary_candidates(new_version)
        if same_options and has_fixed_bounds
        else new_version.read("counts")
    )
    with Stage.write(merge_counts(counts)) as merged_counts:
        new_version.write({"terms": fit_terms(merged_counts.rows, options)})
    if len(new_version.parts("counts")) > MAX_COUNT_PARTS:
        new_version.write({"counts": merge_counts(new_version.read("counts"))})
    new_version.publish(lexicon.settings, options=asdict(options))
    return True


def _vocabulary_candidates(new_version: ModelFolder) -> DataFrame:
    """Return counts for lemmas in the previous vocabulary or the new text; no others increased."""
    counts = new_version.read("counts")
    new_counts = new_version.read("counts", newest_only=True)
    lemmas = (
        new_version.read("terms")
        .select("lemma")
        .union(new_counts.select("lemma"))
        .distinct()
    )
    candidates = Lookup.measured(lemmas, ["lemma"]).join_to(
        counts, "semi", spread_by=["lemma"]
    )
    return candidates.unionByName(counts.filter(F.col("lemma").isNull()))


def update_weekly(
    lines: DataFrame,
    lexicon: Lexicon,
    models_folder: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> list[date]:
    """Publish a version, named after its Monday, for each UTC week of ``loaded_at`` with new lines.

    Each version records the ``doc_id`` of the lines it has counted, so every line is processed
    exactly once, however late it arrives. Late-arriving lines go into a revision of the latest
    week, saved alongside the original, so the latest version always covers all lines.

    Returns:
        The weeks that were published or revised.
    """
    versions = list_model_versions(lines.sparkSession, models_folder)
    pending = lines.select("doc_id", "loaded_at")
    week = utc_week("loaded_at")
    if versions:
        latest = ModelFolder.open(lines.sparkSession, f"{models_folder}/{versions[-1]}")
        if not latest.parts("line_ids"):
            raise ValueError(
                f"Version {versions[-1]} does not say which lines it has counted"
            )
        pending = shuffle_join(pending, latest.read("line_ids"), how="anti")
        week = F.greatest(week, F.lit(_parse_version_week(versions[-1])))

    metrics = {
        "since": F.min(F.unix_micros("loaded_at")),
        "weeks": F.collect_set("week"),
    }
    with Stage.write(
        pending.withColumn("week", week.cast("string")), **metrics
    ) as new_lines:
        if not new_lines.n_rows:
            return []
        if versions:
            is_recent = F.col("loaded_at") >= F.timestamp_micros(
                F.lit(new_lines.totals["since"])
            )
            lines = semi_join_documents(lines.filter(is_recent), new_lines.rows)
        with Stage.write(
            count_lemmas(lines.withColumn("week", week), lexicon, ["week"])
        ) as counts:
            for week_start in sorted(new_lines.totals["weeks"]):
                revision = sum(name.startswith(week_start) for name in versions)
                publish_version(
                    counts.rows.filter(F.col("week") == week_start).drop("week"),
                    lexicon,
                    models_folder,
                    f"{week_start}.{revision:06}" if revision else week_start,
                    options,
                    line_ids=new_lines.rows.filter(F.col("week") == week_start).select(
                        "doc_id"
                    ),
                )
    return sorted(map(_parse_version_week, new_lines.totals["weeks"]))


def weekly_versions(spark: SparkSession, models_folder: str) -> DataFrame:
    """Return the terms of the latest revision saved by :func:`update_weekly` for each ``week``."""
    latest_by_week = {
        _parse_version_week(name): name
        for name in list_model_versions(spark, models_folder)
    }
    weekly_terms = [
        load_model(spark, f"{models_folder}/{name}").terms.withColumn(
            "week", F.lit(week)
        )
        for week, name in latest_by_week.items()
    ]
    empty_df = spark.createDataFrame([], _HISTORY_SCHEMA).limit(0)
    return reduce(DataFrame.unionByName, weekly_terms, empty_df)


def _parse_version_week(version: str) -> date:
    return date.fromisoformat(version.partition(".")[0])
