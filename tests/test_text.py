import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spark_digest.model import UNICODE_SETTINGS, Lexicon, TextSettings
from spark_digest.operators import text
from spark_digest.operators.quotations import split_quoted_sentences
from spark_digest.queries.steps_sql import preprocessing_ctes
from tests.building import collect_column, make_documents, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql

TEXT_FRAGMENTS = [
    "Mr.",
    "Mrs.",
    "vs.",
    "a.",
    "B.",
    "ab",
    "1",
    *".!?;\"')](<>“”\n\t",
    " ",
    " ",
    " ",
]


def generate_random_texts(count: int) -> list[str]:
    """Generate random strings from fragments that exercise the sentence-splitting rules."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def collect_sentences(spark, raw, splitter=text.split_sentences, **options):
    return collect_column(
        splitter(make_documents(spark, raw), **options), "sentence", "sentence_id"
    )


def collect_lemmas(spark, raw, lexicon):
    [lemmas] = collect_column(
        text.lemma_arrays(make_documents(spark, raw), lexicon), "lemmas"
    )
    return lemmas


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (
            'Prof. Dr. Lee paid $4.8 million in the U.S. today. "Is it so?"',
            ["Prof. Dr. Lee paid $4.8 million in the U.S. today.", '"Is it so?"'],
        ),
        ("It is; <b>really</b>!\nEnd", ["It is;", "really !", "End"]),
        ("A title\nand its text.", ["A title and its text."]),
        (
            "(See the U.S.) It goes on. mr. Lee",
            ["(See the U.S.) It goes on.", "mr.", "Lee"],
        ),
        ("Same. Same.", ["Same.", "Same."]),
        ("<p> </p>", []),
        (None, []),
    ],
)
def test_sentence_boundaries(spark, raw, expected):
    assert collect_sentences(spark, raw) == expected


def test_single_pass_splitter_matches_reference_sql_on_random_text(
    spark, folder, tmp_path
):
    documents = make_documents(spark, *generate_random_texts(5000))
    pq.write_table(documents.toArrow(), tmp_path / "texts.parquet")
    ctes = preprocessing_ctes(f"SELECT *, '' AS scope FROM '{tmp_path}/texts.parquet'")
    expected = run_sql(f"{ctes} SELECT * EXCLUDE (scope) FROM sentences", folder)
    assert_same_rows(text.split_sentences(documents), expected)


@pytest.mark.parametrize("splitter", [text.split_sentences, split_quoted_sentences])
def test_space_joined_sentences_equal_cleaned_text(spark, tables, splitter):
    texts = generate_random_texts(2000) + collect_column(tables.articles, "text")
    documents = make_documents(spark, *texts)
    ordered_sentences = F.sort_array(
        F.collect_list(F.struct("sentence_id", "sentence"))
    ).sentence
    reconstructed_df = (
        splitter(documents)
        .groupBy("doc_id")
        .agg(F.array_join(ordered_sentences, " ").alias("text"))
    )
    assert collect_sorted_rows(reconstructed_df) == collect_sorted_rows(
        text.strip_markup(documents).filter("text != ''")
    )


@pytest.mark.parametrize("splitter", [text.split_sentences, split_quoted_sentences])
def test_splits_repeated_patterns_in_linear_time(spark, splitter):
    # Synthetic worst-case inputs for regex matching.
    patterns = [
        "<",
        "a.",
        ".",
        ")",
        '"',
        ' "a',
        "“",
        " ",
        "\n",
        "\n ",
        "ab ",
        "a.b ",
        "\n1. ",
    ]
    patterns += [" 'a", "('a", "\n\n“a", " 1) a", "<li "]
    documents = make_documents(
        spark, *(f"x.{pattern * 300_000}x" for pattern in patterns)
    )
    start_time = time.monotonic()
    assert splitter(documents).select("doc_id").distinct().count() == len(patterns)
    assert time.monotonic() - start_time < 90


def test_strip_markup_preserves_entities_and_script_bodies(spark):
    pages = make_documents(
        spark, "<script>go()</script><p>a &amp; b</p>", "a <b\nc> d < e", None
    )
    assert collect_column(text.strip_markup(pages), "text") == [
        "go() a &amp; b",
        "a d < e",
        None,
    ]


def test_markup_patterns_and_abbreviations_are_configurable(spark):
    settings = TextSettings(markup_patterns=(r"\[\d+\]",), abbreviations=("Fig",))
    actual = collect_sentences(
        spark, "See Fig. 2[1] <here>. Dr. Lee", settings=settings
    )
    assert actual == ["See Fig. 2 <here>.", "Dr.", "Lee"]


def test_words_keep_only_ascii_letters_digits_and_underscores(spark, lexicon):
    actual = collect_lemmas(spark, "für $4.8 Well-Known a_b --", lexicon)
    assert actual == ["fr", "48", "wellknown", "a_b"]


def test_unicode_words_keep_every_letter_mark_and_digit(spark, lexicon):
    unicode_lexicon = Lexicon(lexicon.stop_words, settings=UNICODE_SETTINGS)
    actual = collect_lemmas(spark, "FÜR e\u0301té, 日本語 ٣ 𐐀! 🚀 ½", unicode_lexicon)
    assert actual == ["für", "e\u0301té", "日本語", "٣", "𐐨"]


def test_stop_words_are_matched_after_normalization_and_before_lemmatization(
    spark, lexicon
):
    assert collect_lemmas(spark, "The don't It's MICE comet", lexicon) == [
        "dont",
        "mouse",
        "comet",
    ]


@pytest.mark.parametrize(
    ("exact", "expected"), [(False, ["Ice"]), (True, ["the", "It", "Ice"])]
)
def test_preserves_case_when_lowercasing_is_disabled(spark, lexicon, exact, expected):
    settings = TextSettings(lowercase=False, case_sensitive_stop_words=exact)
    cased_lexicon = Lexicon(lexicon.stop_words, settings=settings)
    assert collect_lemmas(spark, "The the It Ice", cased_lexicon) == expected


def test_default_lexicon_has_english_stop_words(spark):
    assert collect_lemmas(
        spark, "They were between comets", Lexicon.english(spark)
    ) == ["comets"]


def test_fused_and_stepwise_lemmatization_match(tables):
    sentences = text.split_sentences(tables.articles)
    words = text.normalize_tokens(text.tokenize(sentences))
    stepwise_df = text.lemmatize(
        text.remove_stop_words(words, tables.lexicon), tables.lexicon
    )
    fused_df = text.sentence_lemmas(sentences, tables.lexicon)
    columns = ["doc_id", "sentence_id", "pos", "word", "lemma"]
    assert collect_sorted_rows(fused_df, *columns) == collect_sorted_rows(
        stepwise_df, *columns
    )


@pytest.mark.parametrize(
    "expected",
    [
        ['"Is it so?" she asked.', "Nobody knew."],
        ['"Is it so?" Dr. Lee asked.', "Nobody knew."],
        ['He said, "We won. It was close."', "Then he left."],
        ['"We won," he said.', '"It was close."', "Lee said no more."],
        ["“We won. It was close!”", "Then he left."],
        ['("Stop. Now!")', "They stopped."],
        ['The "big" plan failed.', 'The "small" one did not.'],
        ['"We won."', "iPhones were raised."],
        ['The label "U.S." was missing.'],
        ['"An open quote.', "It is never closed."],
        ['A 5" nail.', 'A 3" screw.'],
        ["Steps: 1. Mix it.", "2. Bake it."],
        ["It ended in 2021.", "Then it began."],
        ["'We won. It wasn't close.'", "Then he left."],
        ["“We won. 'Go. Now.' It was close.”", "Then he left."],
        ['“We won. It was close."', "Then he left."],
        ['"It is 5" or more. Take it."', "He did."],
        ["«Do this: 1. Mix. 2. Bake.»", "The dogs' bowls.", "It's done."],
        ["Steps: 3. Mix it", "4. Bake it", "5. Eat it."],
        ["2.1. Mix it;", "2.2. Bake it."],
        ["Wait... and see…", "Done."],
    ],
)
def test_does_not_split_within_quotations_or_numbered_steps(spark, expected):
    assert (
        collect_sentences(spark, " ".join(expected), split_quoted_sentences) == expected
    )


def test_list_items_and_paragraphs_start_sentences(spark):
    raw = 'Title\r\n\r\nWe need:\n1. "flour"\n2) milk and\neggs\n* salt\nThat is all.'
    result_df = split_quoted_sentences(make_documents(spark, raw))
    assert collect_sorted_rows(
        result_df, "sentence_id", "sentence", "has_quotation", "is_list_item"
    ) == [
        (0, "Title", False, False),
        (1, "We need:", False, False),
        (2, '1. "flour"', True, True),
        (3, "2) milk and eggs", False, True),
        (4, "* salt", False, True),
        (5, "That is all.", False, False),
    ]


def test_preserves_reopened_quotations_and_splits_html_list_items(spark):
    raw = '"We won. Yes.\n\n"It was close." So:<ol><li>mix</li><li>bake</li></ol>"Open.\n\nEnd."'
    expected = [
        '"We won. Yes. "It was close."',
        "So:",
        "mix",
        "bake",
        '"Open.',
        'End."',
    ]
    assert collect_sentences(spark, raw, split_quoted_sentences) == expected
