import pytest

from spark_digest.cli import main
from spark_digest.sources.model_store import save_model
from spark_digest.streaming.folder_summaries import FolderSummaries
from tests.building import WORKED_EXAMPLE, make_documents, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with corpus and input files."""
    files = {
        "corpus/all.txt": "\n".join(WORKED_EXAMPLE),
        "input/story.txt": "Rock gas.\nIt is comets.\n",
        "stop.txt": "it\n\nis \n",
        "forms.tsv": "comets\tcomet\n",
        "settings": f"--stop-words={tmp_path}/stop.txt\n--lemma-forms={tmp_path}/forms.tsv\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def test_train_then_summarize_folder(spark, run, tmp_path, capsys):
    run("train --corpus ~/corpus --models ~/models @~/settings")
    model_path = capsys.readouterr().out.strip()
    run(f"summarize-folder --input ~/input --output ~/output --model {model_path}")
    summaries_df = spark.read.parquet(f"{tmp_path}/output/summaries")
    assert collect_sorted_rows(summaries_df) == [
        ("story.txt", 2, 1, "It is comets.", "comet")
    ]


def test_summarize_table_trains_model_from_corpus(spark, run, tmp_path):
    make_documents(spark, "Gas. Moon. Ice.").write.parquet(f"{tmp_path}/table")
    run(
        "summarize-table --input ~/table --output ~/output --corpus ~/corpus --ratio 0.4"
    )
    summaries_df = spark.read.parquet(f"{tmp_path}/output/summaries").drop("scores")
    assert collect_sorted_rows(summaries_df) == [
        (0, 3, 2, "Moon.\nIce.", ["moon", "ice"], [1, 2, 0])
    ]


@pytest.mark.parametrize(
    ("options", "summary"),
    [("", '"Ice.'), ("--no-lemmas", "Rocks."), ("--splitter quoted", '"Ice. Ice."')],
)
def test_dictionary_and_splitter_are_saved_with_the_model(
    spark, run, tmp_path, capsys, options, summary
):
    (tmp_path / "corpus/all.txt").write_text("rocks\nrock ice\nrock ice\nrock ice")
    make_documents(spark, 'Rocks. "Ice. Ice."').write.parquet(f"{tmp_path}/table")
    run(f"train --corpus ~/corpus --models ~/models {options}")
    run(
        f"summarize-table --input ~/table --output ~/output --model {capsys.readouterr().out}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/summaries"), "summary"
    ) == [(summary,)]


def test_vocabulary_writes_csv_report(run, model, tmp_path):
    run(f"vocabulary --output ~/report --model {save_model(model, str(tmp_path))}")
    first_part = min(tmp_path.glob("report/*.csv")).read_text()
    assert first_part.startswith("vocab_id,lemma,idf\n0,gas,0.0\n")


def test_watch_summarizes_input_folder(spark, run, model, tmp_path):
    run(
        f"watch --input ~/input --output ~/output --model {save_model(model, str(tmp_path))}"
    )
    summaries_df = FolderSummaries(spark, f"{tmp_path}/output", model).result()
    assert collect_sorted_rows(summaries_df, "path", "summary") == [
        ("story.txt", "It is comets.")
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("--model ~/none", "no saved model"),
        ("--corpus ~/none", "does not exist"),
        ("", "or a corpus"),
        ("--ratio 2", "between 0 and 1"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, options, message):
    with pytest.raises(SystemExit) as exc_info:
        run(f"summarize-folder --input ~/input --output ~/output {options}")
    assert exc_info.value.code != 0 and message in capsys.readouterr().err
