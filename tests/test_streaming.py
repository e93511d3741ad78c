"""Streaming tests that process each input batch with a new job instance on the same folder."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spark_digest.plans.lineage import get_checkpoint_folder
from spark_digest.sources.folders import watch_documents
from spark_digest.sources.tables import SCHEMAS, rename_pick_columns, training_lines
from spark_digest.streaming.base import read_table_stream
from spark_digest.streaming.change_feed import (
    KeywordCounts,
    LiveSummaries,
    VocabularyCoverage,
)
from spark_digest.streaming.consensus import LiveConsensus
from spark_digest.streaming.folder_summaries import FolderSummaries
from spark_digest.streaming.idf_model import IncrementalModelTrainer
from tests.building import (
    WORKED_EXAMPLE,
    make_documents,
    collect_sorted_rows,
    make_dataframe,
)
from tests.odd_rows import MONDAY


def at(hours: float):
    return MONDAY + timedelta(hours=hours)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's feed and returns the feed as a stream."""

    def append_to_feed(table_name: str, rows: list[tuple]):
        feed_dir = str(tmp_path / "feed")
        make_dataframe(spark, SCHEMAS[table_name], rows).write.mode("append").parquet(
            feed_dir
        )
        return read_table_stream(spark, feed_dir, table_name)

    return append_to_feed


@pytest.fixture
def job_folder(tmp_path):
    return str(tmp_path / "job[1]")


def run(job, stream):
    job.run(stream)
    return job.result()


def crash_after_writing(job, stream) -> None:
    """Apply a micro-batch, then fail before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(job, stream)


def test_each_file_is_summarized_exactly_once(spark, model, tmp_path, job_folder):
    input_dir = tmp_path / "inbox"
    (input_dir / "sub").mkdir(parents=True)
    files = {"a.txt": "Ice.\nGas.", "b.md": "Ice.", "c.txt": "", "sub/d.txt": "Ice."}
    for name, text in files.items():
        (input_dir / name).write_text(text)
    stream = watch_documents(spark, str(input_dir), f"{job_folder}/arrivals")
    crash_after_writing(FolderSummaries(spark, job_folder, model), stream)

    (input_dir / "old file.txt").write_text("Gas. Comets.")
    os.utime(input_dir / "old file.txt", (1e9, 1e9))
    special_names = [".a.txt", "10:30.txt", "_a.txt"]
    for name in [*special_names, "10:30.log"]:
        (input_dir / name).write_bytes("\ufeffMoon. Gas.".encode())
    job = FolderSummaries(spark, job_folder, model)
    job.watch(str(input_dir))
    job.watch(str(input_dir))
    assert collect_sorted_rows(job.result()) == [
        *((name, 2, 1, "\ufeffMoon.", "moon") for name in special_names),
        ("a.txt", 2, 1, "Ice.", "ice"),
        ("old file.txt", 2, 1, "Comets.", "comet"),
    ]


def test_summaries_reflect_latest_change(spark, model, deliver, job_folder):
    first_batch = [
        (1, 10, "delete", at(5), at(5), None),
        (2, 11, "put", at(1), at(1), "Ice. Gas."),
        (3, 12, "put", at(5), at(5), "Moon. Gas."),
    ]
    crash_after_writing(
        LiveSummaries(spark, job_folder, model), deliver("article_changes", first_batch)
    )
    second_batch = [
        *first_batch,
        (4, 10, "put", at(4), at(900), "Rock. Gas."),
        (5, 11, "put", at(2), at(900), None),
        (6, 12, "delete", at(4), at(900), None),
        (7, 12, "touch", at(9), at(900), None),
    ]
    actual = run(
        LiveSummaries(spark, job_folder, model),
        deliver("article_changes", second_batch),
    )
    assert collect_sorted_rows(actual) == [
        (11, 5, 2, 0, 0, ""),
        (12, 3, 2, 2, 1, "Moon."),
    ]


def test_keywords_are_counted_once_per_sliding_window(
    spark, model, deliver, job_folder
):
    first_batch = [(1, 10, "put", at(0), at(0), "Ice. Gas.")]
    crash_after_writing(
        KeywordCounts(spark, job_folder, model), deliver("article_changes", first_batch)
    )
    second_batch = [*first_batch, (2, 10, "put", at(-0.01), at(900), "Ice ice. Gas.")]
    actual = run(
        KeywordCounts(spark, job_folder, model),
        deliver("article_changes", second_batch),
    )
    assert collect_sorted_rows(actual) == [
        (date(2025, 3, day), "ice", n_puts, pytest.approx(tf * 0.5108256))
        for day, n_puts, tf in [(7, 1, 2), (8, 2, 3), (9, 2, 3), (10, 1, 1)]
    ]


def test_coverage_excludes_late_and_duplicate_puts(spark, model, deliver, job_folder):
    first_batch = [
        (1, 10, "put", at(0), at(48), "Ice is unheard"),
        (2, 11, "put", at(24), at(24), None),
    ]
    run(
        VocabularyCoverage(spark, job_folder, model),
        deliver("article_changes", first_batch),
    )
    late_change = (3, 10, "put", at(0), at(48.001), "Ice")
    second_batch = [*first_batch, late_change, (4, 10, "put", at(1), at(49), "x y")]
    actual = run(
        VocabularyCoverage(spark, job_folder, model),
        deliver("article_changes", second_batch),
    )
    assert collect_sorted_rows(actual) == [
        (date(2025, 3, 10), 2, 4, 1, 0.25, 1),
        (date(2025, 3, 11), 1, 0, 0, None, 1),
    ]


def test_run_cleans_up_scratch_files_and_preserves_spark_conf(
    spark, model, deliver, job_folder
):
    original_conf = spark.conf.getAll
    stream = deliver("article_changes", [(1, 10, "put", at(0), at(0), "Ice")])
    assert run(VocabularyCoverage(spark, job_folder, model), stream).count() == 1
    assert spark.conf.getAll == original_conf
    assert not list(Path(get_checkpoint_folder(spark)).glob("scratch-*"))


def test_incremental_training_matches_batch_training(
    spark, lexicon, model, deliver, job_folder
):
    lines = [
        (i, "a.txt", i, None, at(-1000 * i), text)
        for i, text in enumerate(WORKED_EXAMPLE)
    ]
    job = IncrementalModelTrainer(spark, job_folder, lexicon)
    crash_after_writing(job, training_lines(deliver("corpus_lines", lines[:2])))
    assert "moon" not in dict(collect_sorted_rows(job.model().terms, "lemma", "idf"))

    second_batch = [
        *lines[2:],
        (8, "b.md", 1, None, MONDAY, "ignored"),
        (9, "a.txt", 9, None, MONDAY, ""),
    ]
    stream = training_lines(deliver("corpus_lines", second_batch))
    assert collect_sorted_rows(
        run(IncrementalModelTrainer(spark, job_folder, lexicon), stream)
    ) == collect_sorted_rows(model.terms)


def test_consensus_is_emitted_once_when_all_tools_agree(
    spark, model, deliver, job_folder
):
    def process_picks(*picks):
        job = LiveConsensus(
            spark, job_folder, make_documents(spark, *WORKED_EXAMPLE), model, "ab"
        )
        rows = [(0, tool, sentence_no, at(hours)) for tool, sentence_no, hours in picks]
        consensus = run(job, rename_pick_columns(deliver("tool_picks", rows)))
        hours = (F.unix_seconds("agreed_at") - MONDAY.timestamp()) / 3600
        return collect_sorted_rows(
            consensus.withColumn("hours", hours), "sentence_id", "hours", "kept"
        )

    assert process_picks(
        ("a", 0, 1), ("b", 0, 2), ("a", 1, 3), ("c", 1, 3), ("a", 5, 3)
    ) == [(0, 2, True)]
    assert process_picks(("a", 0, 4), ("b", 1, 500), ("b", 5, 500)) == [
        (0, 2, True),
        (1, 500, False),
    ]
