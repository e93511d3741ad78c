"""Small corpora for testing the training-data operators. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_dataframe

_SYLLABLES = "an be ció dé el fu ga ho ís ja ko lü me no ña pe qui ra su te".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    `a.b` bit bits count fingerprint length rank row score shard size slot spans word
""".split()


def words(rng: Random, n_words: int) -> list[str]:
    """Generate random words in which repeated 5-grams are very unlikely."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(rng: Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random words."""
    return " ".join(words(rng, n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def corpus(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame from a mapping of ``doc_id`` to text."""
    return make_dataframe(
        spark, "doc_id bigint, text string", list(texts.items())
    ).repartition(3)


LONG_TEXT = prose(Random(0), 50_000)
SHARED_TEXT = prose(Random(1), 80)

# The text per id that document-comparison operators must derive from ``make_edge_case_documents``.
EDGE_CASE_TEXTS = {
    -(2**63): SHARED_TEXT,
    0: None,
    1: "",
    2: " \t\r\n",
    3: LONG_TEXT,
    4: f"{LONG_TEXT[-2000:]} ÉÉ \0 😀",
    5: SHARED_TEXT,
    6: "One word",
    2**63 - 1: SHARED_TEXT,
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (5, SHARED_TEXT),
    (6, "Other words"),
    (None, SHARED_TEXT),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents that cover edge cases.

    Includes nulls, blank and very long texts, ties, duplicate rows and ids, and conflicting
    column names.
    """
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    extra_values = [None, *CONFLICTING_COLUMNS[1:]]
    return make_dataframe(
        spark, schema, [(*row, *extra_values) for row in EDGE_CASE_ROWS]
    )


def make_empty_documents(spark: SparkSession) -> DataFrame:
    """Create an empty documents DataFrame."""
    return make_dataframe(spark, "doc_id bigint, text string", [])


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect values keyed by ``doc_id``, which must be unique. Multiple columns yield tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def kept_ids(filtered_df: DataFrame, documents: DataFrame) -> list[int | None]:
    """Assert that a filter left its retained rows unchanged, and return their sorted ids."""
    rows = filtered_df.collect()
    assert filtered_df.dtypes == documents.dtypes and set(rows) <= set(
        documents.collect()
    )
    return sorted(
        (row.doc_id for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
