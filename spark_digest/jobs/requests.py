"""Process a backlog of summary requests, each with its own document, model and ratio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO, kept_count
from spark_digest.operators.summaries import SENTENCE_SEPARATOR, digest
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import Lookup, join_documents, salted_join


def serve_summary_requests(
    requests: DataFrame, documents: DataFrame, models: IdfModel, default_model: str
) -> DataFrame:
    """Return one response per distinct request, rejecting invalid ones without failing the job.

    Each document is ranked once per model, regardless of the number of requests or their ratios.
    The join is salted to avoid skew from frequently requested documents.

    Args:
        requests: rows of ``request_id``, ``doc_id``, ``model`` and ``reduction_ratio``, where
            null means the default. May contain duplicates.
        documents: the available documents.
        models: the available models, scoped by the ``model`` column.
        default_model: the name of the model to use when a request does not specify one.

    Returns:
        Rows with a ``status`` of ``bad_ratio``, ``unknown_model``, ``unknown_document`` or ``ok``.
        ``n_sentences``, ``n_kept`` and ``summary`` are populated when the status is ``ok``.
    """
    validated = truncate_lineage(_validate_requests(requests, models, default_model))
    ranked = _rank_requested_documents(
        validated.filter(F.col("refusal").isNull()), documents, models
    )
    joined = salted_join(
        validated, ranked, ["doc_id", "model"], "left", spread_by=["request_id"]
    )

    n_sentences = F.when(F.col("refusal").isNull(), F.col("n_sentences"))
    lookup_status = F.when(F.col("n_sentences").isNull(), "unknown_document").otherwise(
        "ok"
    )
    responses = joined.select(
        "request_id",
        "doc_id",
        F.coalesce("refusal", lookup_status).alias("status"),
        n_sentences.alias("n_sentences"),
        kept_count(n_sentences, F.col("reduction_ratio")).alias("n_kept"),
        "ranked",
    )
    return responses.withColumn(
        "summary", F.when(F.col("status") == "ok", _summary_column())
    ).drop("ranked")


def _validate_requests(
    requests: DataFrame, models: IdfModel, default_model: str
) -> DataFrame:
    """Apply defaults, deduplicate requests, and set ``refusal`` for an invalid ratio or model."""
    normalized = requests.select(
        "request_id",
        "doc_id",
        F.coalesce("model", F.lit(default_model)).alias("model"),
        F.coalesce("reduction_ratio", F.lit(DEFAULT_REDUCTION_RATIO)).alias(
            "reduction_ratio"
        ),
    ).distinct()
    known_models = models.terms.select(
        "model", F.lit(True).alias("is_known")
    ).distinct()
    # NaN is also rejected, because Spark orders it above every number.
    rejection_reason = F.when(
        ~F.col("reduction_ratio").between(0, 1), "bad_ratio"
    ).when(F.col("is_known").isNull(), "unknown_model")
    joined = Lookup.measured(known_models, ["model"]).join_to(
        normalized, "left", ["request_id"]
    )
    return joined.select(*normalized.columns, rejection_reason.alias("refusal"))


def _rank_requested_documents(
    valid_requests: DataFrame, documents: DataFrame, models: IdfModel
) -> DataFrame:
    """Return a row per requested document and model, with ``ranked`` sentences in reading order."""
    requested = valid_requests.groupBy("doc_id").agg(
        F.collect_set("model").alias("models")
    )
    texts = join_documents(documents.select("doc_id", "text"), requested)
    digests = digest(
        texts.select("doc_id", F.explode("models").alias("model"), "text"), models
    )
    ranked = F.transform(
        "scored_sentences",
        lambda scored: F.struct(
            scored["rank"].alias("rank"), scored.sentence.alias("sentence")
        ),
    )
    return digests.select("doc_id", "model", "n_sentences", ranked.alias("ranked"))


def _summary_column() -> Column:
    top_sentences = F.filter("ranked", lambda entry: entry["rank"] <= F.col("n_kept"))
    return F.array_join(top_sentences.sentence, SENTENCE_SEPARATOR)
