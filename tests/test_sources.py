import re
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spark_digest import IdfModel, Lexicon, TextSettings, summarize
from spark_digest.sources import exports, folders, model_store
from spark_digest.sources.filesystem import escape_glob
from spark_digest.sources.stored_table import StoredTable
from tests.building import (
    WORKED_EXAMPLE,
    make_documents,
    collect_sorted_rows,
    make_dataframe,
)

FILES = {
    "a.txt": "One.\r\n\r\nTwo.\n  \n",
    "B.TXT": "up\n",
    "c d+e%20.txt": "für\rx\n\n",
    "empty.txt": "",
    "notes.md": "ignored",
    "old.txt.bak": "ignored",
    "sub/d.txt": "ignored",
    "year=2025/e.txt": "ignored",
    "folder.txt/f.txt": "ignored",
}


@pytest.fixture
def text_folder(tmp_path):
    root = tmp_path / "my texts"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return root


def test_listing_is_non_recursive_and_filters_by_extension(spark, text_folder):
    case_sensitive_files = [("a.txt", 16), ("c d+e%20.txt", 8)]
    assert (
        collect_sorted_rows(folders.list_text_files(spark, f"file://{text_folder}/"))
        == case_sensitive_files
    )
    case_insensitive_files = folders.list_text_files(
        spark, str(text_folder), ["txt", "md"], case_sensitive=False
    )
    assert collect_sorted_rows(case_insensitive_files) == [
        ("B.TXT", 3),
        *case_sensitive_files,
        ("notes.md", 7),
    ]


def test_read_corpus_lines_drops_only_empty_lines(spark, text_folder):
    lines = folders.read_corpus_lines(spark, str(text_folder))
    assert collect_sorted_rows(lines, "path", "text") == [
        ("B.TXT", "up"),
        ("a.txt", "  "),
        ("a.txt", "One."),
        ("a.txt", "Two."),
        ("c d+e%20.txt", "für"),
        ("c d+e%20.txt", "x"),
    ]
    assert len(set(collect_sorted_rows(lines, "doc_id"))) == 6


def test_read_documents_concatenates_lines_and_assigns_stable_ids(spark, text_folder):
    original_rows = collect_sorted_rows(folders.read_documents(spark, str(text_folder)))
    assert [(path, text) for path, _, text in original_rows] == [
        ("a.txt", "One.  Two.   "),
        ("c d+e%20.txt", "für x "),
    ]
    (text_folder / "0.txt").write_bytes("\ufeffMarked\u2028\r\n".encode())
    new_row, *existing_rows = collect_sorted_rows(
        folders.read_documents(spark, str(text_folder))
    )
    assert new_row[-1] == "\ufeffMarked\u2028" and existing_rows == original_rows


def test_readers_preserve_special_file_names_and_leading_bom(spark, tmp_path):
    files = {
        ".a.txt": "\ufeff",
        "10:30.txt": "Ice",
        "[x]*.txt": "Gas",
        "_a.txt": "\ufeffRock",
    }
    root = tmp_path / "in[1]"
    root.mkdir()
    for name, content in {**files, "10:30.log": "ignored"}.items():
        (root / name).write_bytes(content.encode())
    # This symlink cycle would make a recursive listing loop forever.
    (root / "loop").symlink_to(root)
    assert collect_sorted_rows(
        folders.list_text_files(spark, str(root)), "path"
    ) == list(zip(files))
    for reader in (folders.read_corpus_lines, folders.read_documents):
        assert collect_sorted_rows(reader(spark, str(root)), "path", "text") == list(
            files.items()
        )


@pytest.mark.parametrize("range_bytes", [1, 7, 1000])
def test_large_file_is_partitioned_on_line_boundaries(spark, tmp_path, range_bytes):
    content = "".join(Random(1).choices(["ab", "🚀", " ", "\n", "\r", "\r\n"], k=2000))
    content += "x" * 20 * range_bytes
    (tmp_path / "large.txt").write_bytes(content.encode())
    lines = folders.read_corpus_lines(spark, str(tmp_path), range_bytes=range_bytes)
    doc_ids, texts, partition_ids = zip(
        *collect_sorted_rows(lines.select("doc_id", "text", F.spark_partition_id()))
    )
    assert list(texts) == list(filter(None, content.splitlines()))
    assert len(set(doc_ids)) == len(doc_ids) and len(set(partition_ids)) > 1


def test_folder_without_text_files_returns_no_rows(spark, tmp_path):
    for reader in (
        folders.list_text_files,
        folders.read_corpus_lines,
        folders.read_documents,
    ):
        assert reader(spark, str(tmp_path)).isEmpty()


def test_model_save_load_round_trip_preserves_summaries(spark, model, tmp_path):
    settings = TextSettings(abbreviations=("Orbit",))
    lexicon = Lexicon(model.lexicon.stop_words, model.lexicon.lemma_forms, settings)
    saved = IdfModel(model.terms, lexicon)
    model_path = model_store.save_model(saved, str(tmp_path / "out[1]"))
    loaded = model_store.load_latest_model(spark, str(tmp_path / "out[1]"))

    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d-\d\d-\d\d\.\d+", Path(model_path).name)
    assert loaded.lexicon.settings == settings
    assert collect_sorted_rows(loaded.terms) == collect_sorted_rows(saved.terms)
    documents = make_documents(spark, WORKED_EXAMPLE[0], "It is. Comets. Rocks.")
    assert collect_sorted_rows(summarize(documents, loaded)) == collect_sorted_rows(
        summarize(documents, saved)
    )


def test_model_store_rejects_overwrites_and_ignores_incomplete_versions(
    spark, model, tmp_path
):
    model_store.save_model(model, str(tmp_path), "v1")
    with pytest.raises(FileExistsError):
        model_store.save_model(model, str(tmp_path), "v1")

    model.terms.write.parquet(str(tmp_path / "v2" / "tables-interrupted" / "terms"))
    assert model_store.list_model_versions(spark, str(tmp_path)) == ["v1"]
    with pytest.raises(model_store.ModelNotFoundError):
        model_store.load_model(spark, str(tmp_path / "v2"))

    model_store.save_model(
        IdfModel(model.terms.limit(1), model.lexicon), str(tmp_path), "v2"
    )
    assert model_store.load_latest_model(spark, str(tmp_path)).terms.count() == 1


def test_stored_table_skips_duplicate_and_incomplete_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "out[1]"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), batch=0)
    table.append(spark.range(50), batch=0)
    spark.range(50).write.parquet(
        f"{table.folder}/parts/000000000001-interrupted/bucket=0"
    )
    table.append(spark.range(2, 3), batch=1)
    previous_snapshot = table.read()
    table.replace(spark.range(7, 8))
    assert collect_sorted_rows(previous_snapshot) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(table.read()) == [(7,)]


def test_stored_table_compacts_batches_to_stay_within_max_parts(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = StoredTable(spark, str(tmp_path), "id bigint", sum_ids, max_parts=2)
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
        assert len(table.live_folders()) <= 2
    assert collect_sorted_rows(table.read()) == [(10,)]


def test_small_batches_are_compacted_without_rewriting_large_parts(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "doc_id bigint", n_buckets=4, max_parts=3)
    table.replace(spark.range(100_000).toDF("doc_id"))
    large_parts = set(table.live_folders())
    single_document = spark.range(7, 8).toDF("doc_id")
    for _ in range(9):
        table.append(single_document)
        assert (
            large_parts < set(table.live_folders()) and len(table.live_folders()) <= 6
        )
    assert table.next_batch() == 10 and table.read().count() == 100_009
    assert 20_000 < table.read(near=single_document).count() < 30_000


def test_exports_are_lossless_and_overwrite_previous_output(spark, tmp_path):
    schema = "doc_id bigint, sentence_id int, sentence string"
    output_dir = str(tmp_path / "out[1]")
    rows = [
        (-(2**63), 0, '\ufeff"Quoted" \\n back\\slash'),
        (2**63 - 1, 7, "für 🚀\u2028\x85\x00."),
    ]
    exports.write_results(
        make_dataframe(spark, schema, [(1, 1, "Earlier.")]), output_dir
    )
    exports.write_results(make_dataframe(spark, schema, rows), output_dir)
    for file_format in exports.EXPORT_FORMATS:
        assert (
            collect_sorted_rows(
                exports.read_results(spark, output_dir, file_format, schema)
            )
            == rows
        )
        raw_df = spark.read.load(
            escape_glob(f"{output_dir}/{file_format}"),
            file_format,
            recursiveFileLookup=True,
        )
        assert raw_df.count() == len(rows)
    text = "".join(
        part.read_text("utf-8") for part in Path(output_dir, "text").glob("*.txt")
    )
    assert sorted(text.split("\n")) == ["", *("\t".join(map(str, row)) for row in rows)]


def test_text_export_rejects_line_breaks_and_preserves_previous_output(spark, tmp_path):
    summaries = make_dataframe(
        spark, "doc_id bigint, summary string", [(1, "Ice.\nGas.")]
    )
    exports.write_results(summaries, str(tmp_path), ["json"])
    with pytest.raises(PySparkException, match="summary"):
        exports.write_results(
            summaries.union(summaries), str(tmp_path), ["json", "text"]
        )
    actual = exports.read_results(
        spark, str(tmp_path), "json", summaries.schema.toDDL()
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(summaries)
    assert [path.name for path in tmp_path.iterdir()] == ["json"]
