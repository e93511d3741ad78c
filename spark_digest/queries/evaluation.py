"""Queries that evaluate the default model's article summaries against external summarizers."""

from pyspark.sql import DataFrame, SparkSession

from spark_digest.evaluation import (
    alignment,
    consensus,
    experiments,
    learning,
    sampling,
    significance,
    word_overlap,
)
from spark_digest.operators.matrix import document_cells
from spark_digest.operators.scoring import (
    choose_sentences,
    score_documents,
    compute_raw_scores,
)
from spark_digest.operators.summaries import summarize
from spark_digest.operators.text import split_sentences
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import semi_join_documents
from spark_digest.queries.matrices import article_cells
from spark_digest.queries.results import results_folder
from spark_digest.sources.tables import TableReader

CONSENSUS_TOOLS = ("tool_a", "tool_b", "tool_c")
TUNED_EXPONENTS = (0, 0.25, 0.5, 0.75, 1)
TUNED_RATIOS = (0.5, 0.666667, 0.75, 0.9)


def consensus_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sentences selected by all three consensus tools."""
    tables = TableReader(spark, sf_dir)
    return consensus.consensus_sentences(
        tables.picks, _sentences_with_tool_coverage(tables), CONSENSUS_TOOLS
    )


def tool_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise agreement between tools."""
    tables = TableReader(spark, sf_dir)
    return consensus.tool_agreement(tables.picks, _sentences_with_tool_coverage(tables))


def overlap_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test, per tool and article, whether the summary's overlap with the tool exceeds chance."""
    tables = TableReader(spark, sf_dir)
    ranked = choose_sentences(compute_raw_scores(_cells_with_tool_coverage(tables)))
    overlaps = significance.count_overlaps(
        ranked, consensus.distinct_picks(tables.picks), ["tool"]
    )
    return significance.overlap_significance(overlaps)


def holm_bonferroni(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the Holm-Bonferroni correction to all (tool, article) tests as one family."""
    p_values = overlap_significance(spark, sf_dir).select("tool", "doc_id", "p_value")
    return significance.holm_bonferroni(p_values)


def evaluate_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each summary against the tool consensus, adjusting p-values across all articles."""
    tables = TableReader(spark, sf_dir)
    gold = truncate_lineage(_get_gold_sentences(tables))
    ranked = score_documents(semi_join_documents(tables.articles, gold), tables.model())
    return significance.evaluate(ranked, gold)


def align_tool_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the lines of text-only tool summaries with their source article sentences."""
    tables = TableReader(spark, sf_dir)
    return alignment.align_tool_summaries(
        tables.read("tool_summaries"), tables.articles
    )


def evaluate_against_tool(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each summary against each text-only tool, adjusting p-values per tool."""
    tables = TableReader(spark, sf_dir)
    tool_summaries = tables.read("tool_summaries")
    gold = consensus.distinct_picks(
        alignment.align_tool_summaries(tool_summaries, tables.articles)
    )
    ranked = score_documents(
        semi_join_documents(tables.articles, tool_summaries), tables.model()
    )
    return significance.evaluate(ranked, gold, by=["tool"])


def evaluate_word_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each summary's ROUGE-1/2/L against each text-only tool's latest summary."""
    tables = TableReader(spark, sf_dir)
    tool_summaries = tables.read("tool_summaries")
    summaries = summarize(
        semi_join_documents(tables.articles, tool_summaries), tables.model()
    )
    return word_overlap.evaluate_word_overlap(summaries, tool_summaries)


def compare_summarizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both length penalties and a lead baseline against the consensus, per section."""
    tables = TableReader(spark, sf_dir)
    scores = compute_raw_scores(_cells_with_tool_coverage(tables))
    return experiments.compare_summarizers(
        scores, _get_gold_sentences(tables), tables.articles
    )


def cell_weight_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each matrix weighting scheme against the consensus."""
    tables = TableReader(spark, sf_dir)
    return experiments.cell_weight_experiment(
        _cells_with_tool_coverage(tables), _get_gold_sentences(tables)
    )


def tune_penalty_and_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search the length penalty exponent and reduction ratio against the consensus."""
    tables = TableReader(spark, sf_dir)
    scores = compute_raw_scores(_cells_with_tool_coverage(tables))
    return experiments.tune_penalty_and_ratio(
        scores, _get_gold_sentences(tables), TUNED_EXPONENTS, TUNED_RATIOS
    )


def selection_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each length penalty's bias toward short sentences."""
    scores = compute_raw_scores(article_cells(TableReader(spark, sf_dir)))
    return experiments.selection_by_length(scores)


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample five articles of typical length per section, with their summaries."""
    tables = TableReader(spark, sf_dir)
    return sampling.sample_for_review(tables.articles, tables.model())


def learn_sentence_picker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a sentence classifier, and return each sentence's consensus probability."""
    labelled = _labelled_sentences(TableReader(spark, sf_dir))
    return learning.learn_sentence_picker(
        labelled, results_folder(spark, "learn_sentence_picker")
    )


def learn_length_penalty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the length penalty exponent to the consensus labels."""
    return learning.learn_length_penalty(
        _labelled_sentences(TableReader(spark, sf_dir))
    )


def _sentences_with_tool_coverage(tables: TableReader) -> DataFrame:
    """Return the sentences of articles with selections from at least one tool."""
    covered_articles = semi_join_documents(tables.articles, tables.picks)
    return split_sentences(covered_articles.select("doc_id", "text"))


def _cells_with_tool_coverage(tables: TableReader) -> DataFrame:
    """Return the matrix cells of articles with selections from at least one tool."""
    return document_cells(
        semi_join_documents(tables.articles, tables.picks), tables.model()
    )


def _get_gold_sentences(tables: TableReader) -> DataFrame:
    return consensus.unanimous_picks(tables.picks, CONSENSUS_TOOLS)


def _labelled_sentences(tables: TableReader) -> DataFrame:
    picks = consensus.valid_picks(tables.picks, _sentences_with_tool_coverage(tables))
    ranked = score_documents(tables.articles, tables.model())
    return learning.label_sentences(ranked, picks, CONSENSUS_TOOLS)
