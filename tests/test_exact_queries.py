"""Test every exact query against its reference SQL on sample tables with edge-case rows."""

import pytest

from spark_digest.plans.lookups import BROADCAST_LIMIT_SETTING
from spark_digest.queries import (
    abstractive,
    abstractive_sql,
    evaluation,
    evaluation_sql,
    matrices,
    matrices_sql,
    models,
    models_sql,
    scores,
    scores_sql,
    summaries,
    summaries_sql,
    text,
    text_sql,
)
from tests.comparing import assert_same_rows, run_sql

EXPECTED_SQL = {
    summaries.summarize: summaries_sql.SUMMARIES,
    summaries.summarize_positional: summaries_sql.POSITIONAL_SUMMARIES,
    summaries.bootstrap_summarizer: summaries_sql.BOOTSTRAPPED_SUMMARIES,
    summaries.summarize_self_trained: summaries_sql.SELF_TRAINED_SUMMARIES,
    summaries.summarize_pages: summaries_sql.PAGE_SUMMARIES,
    summaries.summarize_unicode: summaries_sql.SUMMARIES_BY_LANGUAGE,
    summaries.section_digest: summaries_sql.SECTION_DIGESTS,
    summaries.summary_coverage: summaries_sql.SUMMARY_COVERAGE,
    summaries.audit_articles: summaries_sql.ARTICLE_AUDIT,
    summaries.serve_summary_requests: summaries_sql.ANSWERED_REQUESTS,
    summaries.upsert_summaries: summaries_sql.CURRENT_SUMMARIES,
    summaries.resummarize_with_new_model: summaries_sql.SUMMARY_CHANGES,
    summaries.write_results: summaries_sql.EXPORTED_SENTENCES,
    text.clean_whitespace: text_sql.CLEANED_ARTICLES,
    text.strip_markup: text_sql.PLAIN_PAGES,
    text.split_sentences: text_sql.SENTENCES,
    text.tokenize: text_sql.TOKENS,
    text.normalize_tokens: text_sql.WORDS,
    text.remove_stop_words: text_sql.CONTENT_WORDS,
    text.lemmatize: text_sql.LEMMAS,
    text.lemma_arrays: text_sql.LEMMA_ARRAYS,
    text.annotate: text_sql.ANNOTATED_SENTENCES,
    models.fit_vocabulary: models_sql.COMPACT_VOCABULARY,
    models.fit_idf: models_sql.ARTICLE_MODEL_WITHOUT_RARE_WEIGHTS,
    models.fit_model: models_sql.ARTICLE_LINE_MODEL,
    models.vocabulary_report: models_sql.CORPUS_VOCABULARY,
    models.save_model: models_sql.ARTICLE_MODEL,
    models.load_model: summaries_sql.SUMMARIES,
    models.update_idf_model: models_sql.WEEKLY_MODELS,
    models.validate_models: models_sql.MODEL_VALIDITY,
    models.model_drift: models_sql.MODEL_DRIFT,
    models.unknown_lemmas: models_sql.UNKNOWN_LEMMAS,
    models.vocabulary_size_sweep: models_sql.VOCABULARY_SIZE_EFFECTS,
    models.corpus_profile: models_sql.CORPUS_PROFILE,
    models.idf_by_genre: models_sql.IDF_BY_GENRE,
    models.derive_lemma_forms: models_sql.PROPOSED_LEMMA_FORMS,
    matrices.term_frequencies: matrices_sql.COUNT_VECTORS,
    matrices.tfidf: matrices_sql.LEMMA_WEIGHTS,
    matrices.restrict_to_vocabulary: matrices_sql.KNOWN_OCCURRENCES,
    matrices.lemma_occurrences: matrices_sql.CONCORDANCE,
    matrices.sentence_lemma_weights: matrices_sql.MATRIX_CELLS,
    matrices.renumber_sentences: matrices_sql.SENTENCE_NUMBERS,
    matrices.lemma_spread: matrices_sql.LEMMA_SPREAD,
    matrices.lemma_table: matrices_sql.RANKED_LEMMAS,
    matrices.sentence_lengths: matrices_sql.SENTENCE_LENGTHS,
    matrices.sentence_table: matrices_sql.SCORABLE_SENTENCES,
    matrices.lemma_sentence_matrix: matrices_sql.MATRIX_ROWS,
    scores.penalize_length: scores_sql.PENALIZED_SCORES,
    scores.rank_sentences: scores_sql.RANKED_SENTENCES,
    scores.penalize_length_positional: scores_sql.POSITIONALLY_RANKED_SENTENCES,
    scores.summary_size: scores_sql.SUMMARY_SIZES,
    scores.select_sentences: scores_sql.KEPT_SENTENCES,
    scores.keywords: scores_sql.KEYWORDS,
    scores.keyword_index: scores_sql.KEYWORD_INDEX,
    scores.trending_keywords: scores_sql.TRENDING_KEYWORDS,
    evaluation.consensus_sentences: evaluation_sql.CONSENSUS_SENTENCES,
    evaluation.tool_agreement: evaluation_sql.TOOL_AGREEMENT,
    evaluation.overlap_significance: evaluation_sql.OVERLAP_TESTS,
    evaluation.holm_bonferroni: evaluation_sql.CORRECTED_OVERLAP_TESTS,
    evaluation.evaluate_summaries: evaluation_sql.CONSENSUS_EVALUATION,
    evaluation.align_tool_summaries: evaluation_sql.ALIGNED_LINES,
    evaluation.evaluate_against_tool: evaluation_sql.TEXT_TOOL_EVALUATION,
    evaluation.compare_summarizers: evaluation_sql.METHOD_COMPARISON,
    evaluation.cell_weight_experiment: evaluation_sql.WEIGHTING_COMPARISON,
    evaluation.tune_penalty_and_ratio: evaluation_sql.SETTINGS_GRID,
    evaluation.selection_by_length: evaluation_sql.SELECTION_BY_LENGTH,
    evaluation.review_sample: evaluation_sql.SAMPLED_ARTICLES,
    abstractive.batch_inference: abstractive_sql.STUB_MODEL_RESPONSES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(EXPECTED_SQL[query], folder))


@pytest.mark.parametrize(
    "query",
    [
        summaries.summarize_unicode,
        summaries.section_digest,
        summaries.serve_summary_requests,
        matrices.tfidf,
        evaluation.holm_bonferroni,
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, folder, set_conf, query
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(query(spark, folder), run_sql(EXPECTED_SQL[query], folder))
