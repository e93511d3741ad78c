from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spark_digest import IdfModel, TextSettings, fit_model, summarize
from spark_digest.jobs import model_updates, resumable
from spark_digest.jobs.audit import audit_and_quarantine
from spark_digest.jobs.folder_summaries import summarize_folder, train_and_summarize
from spark_digest.jobs.resumable import resumable_table, summarize_resumable
from spark_digest.jobs.summary_table import SummaryTable
from spark_digest.jobs.table_summaries import bootstrap_summarizer, summarize_table
from spark_digest.jobs.training import MissingInputError, load_or_train
from spark_digest.operators.counting import count_lemmas
from spark_digest.operators.training import TrainingOptions
from spark_digest.plans.lineage import get_checkpoint_folder
from spark_digest.sources.model_store import (
    ModelNotFoundError,
    load_latest_model,
    list_model_versions,
    save_model,
)
from spark_digest.sources.tables import SCHEMAS
from tests.building import (
    WORKED_EXAMPLE,
    make_documents,
    collect_sorted_rows,
    make_dataframe,
)
from tests.odd_rows import MONDAY

HOUR = timedelta(hours=1)


def create_folder_with_files(path, **files: str) -> str:
    path.mkdir()
    for name, content in files.items():
        (path / f"{name}.txt").write_bytes(content.encode())
    return str(path)


def list_shared_files(spark) -> set[Path]:
    return set(Path(get_checkpoint_folder(spark)).rglob("part-*"))


def test_trained_and_reloaded_models_produce_same_summaries(spark, lexicon, tmp_path):
    corpus_dir = create_folder_with_files(
        tmp_path / "corpus", all="\n\n".join(WORKED_EXAMPLE)
    )
    text = WORKED_EXAMPLE[0]
    input_dir = create_folder_with_files(
        tmp_path / "input",
        lf=text.replace(" ", "\n"),
        crlf=text.replace(" ", "\r\n"),
        odd="Xyz.",
    )
    models_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "output")

    actual = collect_sorted_rows(
        train_and_summarize(
            spark, corpus_dir, input_dir, models_dir, output_dir, lexicon
        )
    )
    assert actual == [
        ("crlf.txt", 4, 1, "Comet comet dust.", "comet"),
        ("lf.txt", 4, 1, "Comet comet dust.", "comet"),
        ("odd.txt", 0, 0, "", ""),
    ]
    keywords = spark.read.parquet(f"{output_dir}/keywords")
    assert collect_sorted_rows(keywords, "path", "lemma") == [
        ("crlf.txt", "comet"),
        ("lf.txt", "comet"),
    ]
    sentences = spark.read.parquet(f"{output_dir}/sentences").filter("path = 'lf.txt'")
    assert collect_sorted_rows(sentences, "rank", "sentence", "kept") == [
        (1, "Comet comet dust.", True),
        (2, "Orbit.", False),
        (3, "Ice rock dust gas.", False),
        (4, "Rock gas.", False),
    ]

    [version] = list_model_versions(spark, models_dir)
    with pytest.raises(FileExistsError):
        summarize_folder(spark, input_dir, f"{models_dir}/{version}", output_dir)
    assert (
        collect_sorted_rows(
            summarize_folder(
                spark, input_dir, f"{models_dir}/{version}", f"{output_dir}2"
            )
        )
        == actual
    )


def test_saved_quoted_splitter_applies_to_all_outputs(spark, model, tmp_path):
    documents = make_documents(spark, 'Rock gas. "Comet. Gas." Dust gas.', None)
    lexicon = replace(model.lexicon, settings=TextSettings(splitter="quoted"))
    model_path = save_model(replace(model, lexicon=lexicon), str(tmp_path))
    assert collect_sorted_rows(summarize(documents, model), "summary")[-1] == (
        '"Comet.',
    )
    assert collect_sorted_rows(
        summarize_table(documents, model_path, f"{tmp_path}/out[1]")
    ) == [
        (
            0,
            3,
            1,
            '"Comet. Gas."',
            ["comet"],
            [1, 2, 0],
            pytest.approx([1, 0.557493, 0.2435292]),
        ),
        (1, 0, 0, "", [], [], []),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out*/keywords"), "lemma"
    ) == [("comet",)]
    kept_sentences = spark.read.parquet(f"{tmp_path}/out*/sentences").filter("kept")
    assert collect_sorted_rows(kept_sentences, "sentence_id", "sentence") == [
        (1, '"Comet. Gas."')
    ]


def test_bootstrap_saves_derived_dictionary_and_vocabulary_report(spark, tmp_path):
    corpus = make_documents(spark, "The comets", "A comet", "Gas", "Gas", "Gas")
    documents = make_documents(spark, "Gas. Comets. Gas comet.")
    models_dir = f"{tmp_path}/models"
    bootstrap_result = bootstrap_summarizer(
        corpus, documents, models_dir, f"{tmp_path}/1", reduction_ratio=0.4
    )
    assert collect_sorted_rows(bootstrap_result, "summary", "keywords") == [
        ("Gas.\nComets.", ["comet", "gas"])
    ]
    report = spark.read.parquet(f"{tmp_path}/1/vocabulary")
    assert collect_sorted_rows(report, "vocab_id", "lemma") == [
        (0, "gas"),
        (1, "comet"),
    ]
    reloaded_result = summarize_table(
        documents, load_latest_model(spark, models_dir), f"{tmp_path}/2", 0.4
    )
    assert collect_sorted_rows(reloaded_result) == collect_sorted_rows(bootstrap_result)


def test_explicit_model_path_never_falls_back_to_training(spark, model, tmp_path):
    models_dir = str(tmp_path / "models")
    missing_corpus_dir = str(tmp_path / "nowhere")
    model_path = save_model(model, models_dir)
    assert not load_or_train(spark, model_path, missing_corpus_dir, models_dir).trained
    with pytest.raises(ModelNotFoundError):
        load_or_train(
            spark,
            f"{models_dir}/missing",
            create_folder_with_files(tmp_path / "corpus", a="Ice"),
            models_dir,
        )
    with pytest.raises(MissingInputError):
        load_or_train(spark, models_folder=models_dir)
    assert len(list_model_versions(spark, models_dir)) == 1


def test_new_vocabulary_lemma_includes_historical_counts(spark, lexicon, tmp_path):
    def run_weekly_update(*lines):
        rows = [
            (i, MONDAY + weeks * 168 * HOUR, text)
            for i, (weeks, text) in enumerate(lines)
        ]
        corpus = make_dataframe(
            spark, "doc_id bigint, loaded_at timestamp, text string", rows
        )
        options = TrainingOptions(vocab_size=1)
        return model_updates.update_weekly(corpus, lexicon, str(tmp_path), options)

    first_week = date(2025, 3, 10)
    third_week = date(2025, 3, 24)
    assert run_weekly_update((0, "ice ice rock")) == [first_week]
    assert run_weekly_update((0, "this text is not read again"), (2, "rock rock")) == [
        third_week
    ]
    assert run_weekly_update((2, "rock rock")) == []
    assert collect_sorted_rows(model_updates.weekly_versions(spark, str(tmp_path))) == [
        (first_week, "ice", 0, 2, 1, 0.0),
        (third_week, "rock", 0, 3, 2, 0.0),
    ]


def test_late_arriving_line_is_included_in_next_version(
    spark, lexicon, model, tmp_path
):
    def run_weekly_update(*lines):
        rows = [
            (doc_id, MONDAY + days * 24 * HOUR, text) for doc_id, days, text in lines
        ]
        corpus = make_dataframe(
            spark, "doc_id bigint, loaded_at timestamp, text string", rows
        )
        return model_updates.update_weekly(corpus, lexicon, str(tmp_path))

    first_line, *remaining_lines = zip(range(4), [0, 3, -30, 7], WORKED_EXAMPLE)
    assert run_weekly_update(first_line) == [date(2025, 3, 10)]
    assert run_weekly_update((0, 0, "not read again"), *remaining_lines) == [
        date(2025, 3, 10),
        date(2025, 3, 17),
    ]
    assert (
        run_weekly_update(first_line, *remaining_lines) == []
        and len(list_model_versions(spark, str(tmp_path))) == 3
    )
    assert collect_sorted_rows(
        load_latest_model(spark, str(tmp_path)).terms
    ) == collect_sorted_rows(model.terms)


def test_publish_version_writes_incrementally(spark, lexicon, tmp_path, monkeypatch):
    monkeypatch.setattr(model_updates, "MAX_COUNT_PARTS", 2)
    options = TrainingOptions(vocab_size=3)
    files_before = list_shared_files(spark)
    for version, text in enumerate(WORKED_EXAMPLE):
        counts = count_lemmas(make_documents(spark, text), lexicon)
        model_updates.publish_version(
            counts, lexicon, str(tmp_path), f"v{version}", options
        )
    assert (
        list_shared_files(spark) == files_before
        and len(list(tmp_path.glob("*/lemma_forms-*"))) == 1
    )
    latest_counts = spark.read.parquet(f"{tmp_path}/v3/counts-*")
    assert collect_sorted_rows(latest_counts, "lemma") == [(None,), ("gas",), ("moon",)]

    incremental_model = load_latest_model(spark, str(tmp_path))
    batch_model = fit_model(make_documents(spark, *WORKED_EXAMPLE), lexicon, options)
    assert collect_sorted_rows(incremental_model.terms) == collect_sorted_rows(
        batch_model.terms
    )
    assert collect_sorted_rows(incremental_model.counts) == collect_sorted_rows(
        batch_model.counts
    )


def test_versions_are_published_once_and_in_order(model, tmp_path):
    assert model_updates.publish_version(
        model.counts, model.lexicon, str(tmp_path), "v2"
    )
    assert not model_updates.publish_version(
        model.counts, model.lexicon, str(tmp_path), "v2"
    )
    with pytest.raises(ValueError, match="before the latest"):
        model_updates.publish_version(model.counts, model.lexicon, str(tmp_path), "v1")


def test_failed_run_resumes_without_reprocessing_completed_chunks(
    spark, model, tmp_path
):
    make_documents(spark, *WORKED_EXAMPLE).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    table = resumable_table(spark, str(tmp_path / "table"))

    def inject_read_error(condition: str):
        return documents.withColumn(
            "text", F.expr(f"if({condition}, raise_error('lost'), text)")
        )

    def summarize_and_fail_on_last_document(*args):
        return summarize(*args).filter("if(doc_id = 3, raise_error('lost'), true)")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(resumable, "summarize", summarize_and_fail_on_last_document)
        summarize_resumable(documents, model, table, n_chunks=2)
    assert (
        summarize_resumable(inject_read_error("doc_id < 2"), model, table, n_chunks=1)
        == 1
    )
    assert summarize_resumable(documents, model, table) == 0

    assert collect_sorted_rows(table.read(), "doc_id", "run") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert collect_sorted_rows(table.read().drop("run")) == collect_sorted_rows(
        summarize(documents, model)
    )


def test_unsorted_texts_are_read_once_across_chunks(spark, model, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    files_before = list_shared_files(spark)

    @F.arrow_udf("string")
    def count_reads(texts):
        rows_read.add(len(texts))
        return texts

    text_col = count_reads(F.lit("Ice. Gas.")).alias("text")
    documents = spark.range(40).select(F.xxhash64("id").alias("doc_id"), text_col)
    table = resumable_table(spark, str(tmp_path))
    assert summarize_resumable(documents, model, table, n_chunks=4) == 4
    assert (
        rows_read.value == table.read().count() == 40
        and list_shared_files(spark) == files_before
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, lexicon, model, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    documents = make_documents(spark, *WORKED_EXAMPLE)
    flaky_documents = documents.mapInArrow(fail_first_attempt, documents.schema)
    assert collect_sorted_rows(
        fit_model(flaky_documents, lexicon).terms
    ) == collect_sorted_rows(model.terms)

    table = resumable_table(spark, str(tmp_path))
    summarize_resumable(flaky_documents, model, table, n_chunks=1)
    assert collect_sorted_rows(table.read().drop("run")) == collect_sorted_rows(
        summarize(documents, model)
    )


def test_merge_ignores_stale_and_replayed_changes(spark, model, tmp_path):
    def make_changes(*rows):
        timestamped_rows = [
            (*fields, hour and MONDAY + hour * HOUR, MONDAY, text)
            for *fields, hour, text in rows
        ]
        return make_dataframe(spark, SCHEMAS["article_changes"], timestamped_rows)

    table = SummaryTable(spark, str(tmp_path))
    table.initialize(
        make_documents(spark, "Ice. Gas.", "Moon. Gas.", "Dust. Gas."), model
    )
    first_batch = make_changes(
        (1, 0, "delete", 5, None),
        (2, 1, "put", 5, "Comet. Gas."),
        (3, 9, "put", 5, None),
        (4, None, "put", 5, "Ice."),
        (5, 2, "put", None, "Ice."),
        *[(6, 2, "PUT", 5, "Ice.")] * 2,
    )
    table.merge(first_batch, model)
    written_paths = sorted(tmp_path.glob("summaries/*/*"))
    table.merge(
        make_changes((7, 0, "put", 4, "Rock. Gas."), (0, 1, "delete", 5, None)), model
    )
    table.merge(first_batch, model)

    assert sorted(tmp_path.glob("summaries/*/*")) == written_paths
    assert collect_sorted_rows(table.read(), "doc_id", "change_id", "summary") == [
        (1, 2, "Comet."),
        (2, None, "Dust."),
        (9, 3, ""),
    ]
    assert collect_sorted_rows(table.quarantined(), "change_id", "reason") == [
        (4, "missing_doc_id"),
        (5, "missing_changed_at"),
        (6, "unknown_action"),
    ]


def test_merge_reads_and_writes_only_affected_bucket(spark, model, tmp_path):
    table = SummaryTable(spark, str(tmp_path), n_buckets=4)
    files_before = list_shared_files(spark)
    table.initialize(make_documents(spark, *["Ice. Gas."] * 40), model)
    [(target_bucket,)] = spark.sql("SELECT pmod(xxhash64(7L), 4)").collect()
    other_bucket_files = tmp_path.glob(
        f"summaries/parts/*/bucket=[!{target_bucket}]/*.parquet"
    )
    original_contents = {file: file.read_bytes() for file in other_bucket_files}
    for file in original_contents:
        file.write_text("Corrupted on purpose, to show that this file is not read.")
    change = (1, 7, "put", MONDAY, MONDAY, "Moon. Gas.")
    table.merge(make_dataframe(spark, SCHEMAS["article_changes"], [change]), model)
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert (
        len(original_contents) >= 3
        and len(list(tmp_path.glob("summaries/parts/*/bucket=*"))) == 5
    )
    assert collect_sorted_rows(table.read().groupBy("summary").count()) == [
        ("Ice.", 39),
        ("Moon.", 1),
    ]
    assert list_shared_files(spark) == files_before


def test_model_rollout_writes_only_changed_rows(spark, model, tmp_path):
    documents = make_documents(spark, "Comet. Ice. Rock.", "Moon. Gas.", None)
    table = SummaryTable(spark, str(tmp_path))
    table.initialize(documents, model)
    new_model = IdfModel(model.terms.filter("lemma != 'comet'"), model.lexicon)
    report = table.roll_out(documents, new_model)

    assert collect_sorted_rows(report) == [
        (0, 2, 1, "Ice.", 1, 1, True),
        (1, 2, 1, "Moon.", 0, 0, False),
        (2, 0, 0, "", 0, 0, False),
    ]
    latest_batch = spark.read.parquet(str(max(tmp_path.glob("summaries/parts/*"))))
    assert collect_sorted_rows(latest_batch, "doc_id") == [(0,)]


def test_audit_quarantines_invalid_documents(spark, model, tmp_path):
    expected_statuses = {
        None: "unreadable",
        "<p>": "empty",
        "It is.": "no_lemmas",
        "Unheard.": "unknown_lemmas",
        "Ice.": "too_short",
        "Gas. Gas.": "zero_weights",
        "Ice. Gas.": "ok",
    }
    quarantine_dir = str(tmp_path / "quarantine")
    audit = audit_and_quarantine(
        make_documents(spark, *expected_statuses), model, quarantine_dir
    )
    assert collect_sorted_rows(audit, "doc_id", "status") == list(
        enumerate(expected_statuses.values())
    )
    quarantined = dict(
        collect_sorted_rows(spark.read.parquet(quarantine_dir), "text", "status")
    )
    assert quarantined == {
        text: status for text, status in expected_statuses.items() if status != "ok"
    }
