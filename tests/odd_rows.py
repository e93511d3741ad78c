"""Edge-case rows for the sample tables. All texts, including malformed ones, are synthetic."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spark_digest.sources.tables import SCHEMAS

LARGE_ID = 2**63 - 2
MONDAY = datetime(2025, 3, 10, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)

SAMPLE_ARTICLE = 'Comet "dust" \\ ice. Rock gas; orbit moon! Comets für 🚀 dust? Ice. Dust rock ice. Moon.'

_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n",
    "<p></p><br\n/>",
    "The and of. It is.",
    "Привет мир. Γειά σου.",
    "Xqzzy wvvk. Qqqj zzkx.",
    "Comet dust.",
    "Weightless. Weightless weightless. Weightless!",
    "Comet dust. Comet dust. Comet dust.",
    "Comet. Orbit. Moon. Crater. Dust. Ice.",
    "Broken negative. Infinite comet. Missing dust. Broken.",
    '\ufeffDr. Ice met Mr. Rock (i.e. "U.S.") today.) Gas < dust.\r\n'
    "Orbit a.b.cd. Moon\x0bice.. e.g.",
    "comet dust ice rock\u00a0gas orbit\u2028moon\x00 crater",
    "Blank blanks. Comet blanks. Twin twins. Twin.",
    SAMPLE_ARTICLE,
    SAMPLE_ARTICLE,
]
_LINES = [
    SAMPLE_ARTICLE,
    None,
    "",
    "  ",
    "<open tag",
    "shut> comets blanks",
    "rocking rocked rock",
    SAMPLE_ARTICLE,
]
_WEEK_BOUNDARIES = [MONDAY, MONDAY - MICROSECOND]
_SECTIONS = ["science", None, "science"]
_PATHS = [
    "odd {}.txt",
    "odd+{}%20#[x].txt",
    "ödd-{}.txt",
    "_{}.txt",
    ".{}.txt",
    "10:{}.txt",
]

_VALID_PICKS = [
    (9010, 0),
    (9011, 1),
    (9011, 4),
    (9005, 0),
    (9016, 0),
    (9016, 3),
    (LARGE_ID, 2),
]
_INVALID_PICKS = [(9016, None), (9016, -1), (9016, 7), (9000, 0), (404, 0)]


def _hours_after_monday(hours: float) -> datetime:
    return MONDAY + timedelta(hours=hours)


EDGE_CASE_ROWS = {
    "articles": [
        *(
            (
                9000 + i,
                _PATHS[i % 6].format(i),
                "odd",
                _SECTIONS[i % 3],
                _WEEK_BOUNDARIES[i % 2],
                text,
            )
            for i, text in enumerate(_TEXTS)
        ),
        (LARGE_ID, "huge.txt", None, "science", MONDAY, SAMPLE_ARTICLE),
        (-3, "10:30.log", None, None, None, SAMPLE_ARTICLE),
        (-1, "year=2025/nested.txt", None, None, None, SAMPLE_ARTICLE),
        (
            -2,
            "folder.txt/nested.txt",
            None,
            "science",
            _hours_after_monday(24 * 14),
            SAMPLE_ARTICLE,
        ),
    ],
    "corpus_lines": [
        (-1 - i, "odd lines+.TxT", i + 1, None, _WEEK_BOUNDARIES[i % 2], text)
        for i, text in enumerate(_LINES)
    ]
    + [
        (-100 - i, path, 1, None, MONDAY, text)
        for i, (path, text) in enumerate(
            [
                ("_a.txt", "\ufeff"),
                (".a.txt", "\ufeffComet"),
                ("10:30.txt", SAMPLE_ARTICLE),
            ]
        )
    ],
    "briefings": [(9000 + i, text) for i, text in enumerate(_TEXTS)],
    "article_changes": [
        (9001, 9016, "delete", _hours_after_monday(2), _hours_after_monday(-500), None),
        (
            9002,
            9016,
            "put",
            _hours_after_monday(1),
            _hours_after_monday(900),
            SAMPLE_ARTICLE,
        ),
        (
            9002,
            9016,
            "put",
            _hours_after_monday(1),
            _hours_after_monday(900),
            SAMPLE_ARTICLE,
        ),
        (9004, 9017, "put", _hours_after_monday(1), _hours_after_monday(-500), None),
        (9003, 9017, "delete", _hours_after_monday(1), _hours_after_monday(900), None),
        (9005, 404, "delete", _hours_after_monday(0), _hours_after_monday(-500), None),
        (
            9006,
            404,
            "put",
            _hours_after_monday(1),
            _hours_after_monday(49),
            SAMPLE_ARTICLE,
        ),
        (
            9007,
            405,
            "put",
            _hours_after_monday(1),
            _hours_after_monday(49) + MICROSECOND,
            SAMPLE_ARTICLE,
        ),
        (
            9008,
            9008,
            "PUT",
            _hours_after_monday(1),
            _hours_after_monday(1),
            SAMPLE_ARTICLE,
        ),
        (
            9009,
            9008,
            None,
            _hours_after_monday(1),
            _hours_after_monday(1),
            SAMPLE_ARTICLE,
        ),
        (
            9010,
            None,
            "put",
            _hours_after_monday(1),
            _hours_after_monday(1),
            SAMPLE_ARTICLE,
        ),
        (9011, 9008, "put", None, _hours_after_monday(1), SAMPLE_ARTICLE),
    ],
    "summary_requests": [
        (9000 + i, doc_id, name, ratio, MONDAY)
        for i, (doc_id, name, ratio) in enumerate(
            [
                *(
                    (9016, None, ratio)
                    for ratio in (None, 0.0, 0.5, 1.0, -0.1, math.inf, math.nan)
                ),
                (9016, "Base", None),
                (9016, "unusable", None),
                (None, "nowhere", 2.0),
                (None, None, None),
                (404, None, None),
                (9000, "next", None),
                (LARGE_ID, "base", 0.9),
            ]
        )
    ]
    * 2,
    "tool_picks": [
        (doc_id, tool, sentence_no, _hours_after_monday(delay))
        for doc_id, sentence_no in _VALID_PICKS + _INVALID_PICKS
        for tool, delay in [
            ("tool_a", -500),
            ("tool_b", 0),
            ("tool_c", 900),
            ("tool_a", 950),
        ]
    ]
    + [(9016, "Tool_A", 1, MONDAY)],
    "tool_summaries": [
        (9001, 9016, "tool_e", _hours_after_monday(1), "Rock gas"),
        (
            9002,
            9016,
            "tool_e",
            _hours_after_monday(1),
            "* COMET <b>dust</b> ice\r\n\r\n--\rice rock\nnone\n",
        ),
        (9003, 9016, "tool_e", _hours_after_monday(2), None),
        (9004, 9010, "tool_f", _hours_after_monday(1), "comet\ncomet dust\ncomet dust"),
        (9005, 404, "tool_e", _hours_after_monday(1), "Comet dust."),
        (9006, 9000, "tool_e", _hours_after_monday(1), "Comet dust."),
        (9007, 9011, "tool_e", _hours_after_monday(1), ""),
    ],
    "model_terms": [
        ("base", 40_000, "comet", 2.0),
        ("base", 40_000, "orbit", 2.0),
        ("base", 40_001, "moon", 2.0),
        ("base", 40_002, "crater", 2.0),
        ("base", -5, "dust", 1.5),
        ("base", 40_004, "ice", 1.0),
        ("base", 40_005, "rock", 0.5),
        ("base", 40_006, "gas", 0.25),
        ("base", 40_007, "weightless", 0.0),
        ("base", 40_008, "broken", math.nan),
        ("base", 40_009, "negative", -1.0),
        ("base", 40_010, "infinite", math.inf),
        ("base", 40_011, "missing", None),
        ("base", 40_012, "", 3.0),
        ("next", 33_000, "rock", 4.0),
        ("unusable", -1, "comet", None),
    ],
    "lemma_forms": [
        ("comets", "comet"),
        ("comets", "comet"),
        ("comets", "moon"),
        ("comets", None),
        ("twins", None),
        ("blanks", ""),
        ("Dust", "ice"),
    ],
    "stop_words": [("TODAY",), ("",)],
    "documents": [
        *((9000 + i, text, None, None, None) for i, text in enumerate(_TEXTS)),
        (-1, "École 𝐀𝐁 ٣. E\u0301cole 日本語. école! Straße ÜBER.", "null", None, None),
        (-2, "Über straße. École.", "null", None, None),
    ],
    "pages": [(9000 + i, None, text) for i, text in enumerate(_TEXTS)],
}


def copy_tables_with_edge_cases(source: Path, target: Path) -> None:
    """Copy each table from ``source`` to ``target``, appending its edge-case rows."""
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        records = [
            dict(zip(table.schema.names, row, strict=True))
            for row in EDGE_CASE_ROWS[name]
        ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
