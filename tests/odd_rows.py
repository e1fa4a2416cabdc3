"""Synthetic edge-case rows appended to the sample tables."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from doublebill.sources.tables import INPUT_TABLES, table_path
from tests.helpers import INT_MAX, INT_MIN, at

# The last two IDs sort in opposite orders under UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "0",
    "007",
    "7",
    "10",
    "9",
    "a",
    "A",
    " a ",
    "(a,b)",
    "é",
    "e\u0301",
    "Ｚ",
    "🍿",
]

RATINGS = [
    *(
        (user, movie, (i * j) % 11, at(minutes=i * j))
        for i, user in enumerate(EDGE_CASE_IDS)
        for j, movie in enumerate(EDGE_CASE_IDS)
        if (i + 2 * j) % 7
    ),
    *((f"extreme{n}", "huge", INT_MAX - n % 2, at()) for n in range(4)),
    *((f"extreme{n}", "tiny", INT_MIN + n, at()) for n in range(4)),
    *((f"extreme{n}", "zero", 0, at()) for n in range(4)),
    *((f"flat{n}", movie, 7, at()) for n in range(3) for movie in ("same1", "same2")),
    *[("copier", "7", 3, at())] * 230,
    ("copier", "007", 10, at()),
    ("copier", "007", 2, at()),
    ("copier", "007", 9, None),
    ("copier", "9", 4, None),
    ("weekly", "a", 5, at()),
    ("weekly", "A", 5, at(weeks=1)),
    ("weekly", "7", 5, at(weeks=1, microseconds=1)),
    ("early", "a", 5, datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)),
    ("early", "A", 5, datetime(1969, 12, 25, tzinfo=UTC)),
    ("early", "7", 5, datetime(1970, 1, 1, tzinfo=UTC)),
    ("loner", "rated once", 8, at()),
    (None, "a", 1, at()),
    ("a", None, 1, at()),
    ("only nulls", "never rated", None, at()),
    (None, None, None, None),
]

VALID_LINES = [
    "U::M::3",
    "U::M::3",
    "U::N::+3::1",
    "U::O::-3::12345678901",
    "U::P::007::9999999999::extra",
    "U::Q::-0::",
    "U:::M::3::-5",
    '"U"::M::2147483647:: 1',
    '"U"::N::-2147483648::0',
    "::::1",
    "::🍿::000000000000000000002",
    "::Ｚ::3::yesterday",
]
# Deliberately malformed lines, mapped to their expected error types.
MALFORMED_LINES = {
    "": "short",
    "U::M": "short",
    "U::M::": "short",
    "U::M::::": "short",
    "U,M,3,1": "short",
    "user::movie::rating::time": "not_integer",
    "U::M::3.5::1": "not_integer",
    "U::M:: 3::1": "not_integer",
    "U::M::3 ": "not_integer",
    "U::M::3\u2028": "not_integer",
    "U::M::٣": "not_integer",
    "U::M::+": "not_integer",
    "U::M:::": "not_integer",
    "U::M::::1": "not_integer",
    "U::M::2147483648::1": "overflow",
    "U::M::-2147483649": "overflow",
    "U::M::" + "9" * 50: "overflow",
}
LOGS = {
    "007": VALID_LINES,
    "a b+c%20=d.gz": ["U::R::1"],
    "_bad": ["U::S::1", *MALFORMED_LINES],
}

HISTORIES = [
    ("empty", []),
    ("unusable", [None, ("a", None), (None, 1)]),
    (
        "holes",
        [("b", 2), None, ("a", 10), ("a", 9), (None, 1), ("b", 2), ("", INT_MIN)],
    ),
    ("forgetful", [("a", 1), ("b", 1), ("b", 2), ("only theirs", 3)]),
    ("long", [(f"m{n % 150:03}", n % 7) for n in range(600)]),
]

MESSAGES = [
    ("holes", "a", 11, at(), at(days=9)),
    ("holes", "", INT_MIN, at(), at()),
    ("empty", "a", 1, at(), at(microseconds=-1)),
    ("punctual", "a", 1, at(), at(hours=24)),
    ("punctual", "b", 2, at(), at(hours=24, microseconds=1)),
    ("punctual", "c", 3, at(hours=1), at(hours=1)),
    ("punctual", "d", 4, at(hours=2, microseconds=1), at(hours=3)),
    ("punctual", "e", 5, at(minutes=30), at(hours=20)),
    ("punctual", "f", 6, at(microseconds=-1), at()),
    ("changer", "a", 1, at(hours=1), at(hours=1)),
    ("changer", "a", 2, at(hours=1), at(days=15)),
    ("changer", "a", 3, at(), at(days=16)),
    ("changer", "b", 4, None, at()),
    *(
        (f"extreme{n}", movie, INT_MIN, at(), at())
        for n in range(3)
        for movie in ("x", "y")
    ),
    *((f"extreme{n}", "x", 0, at(days=15), at(days=15)) for n in range(3)),
    *((f"extreme{n}", "z", INT_MAX, at(days=15), at(days=15)) for n in range(3)),
    (None, "a", 1, at(), at()),
]

EDITS = [
    ("set", "a", "new", 1),
    ("forget", "a", None, None),
    ("set", "a", "7", 2),
    ("delete", "A", "7", None),
    ("set", "A", "7", INT_MAX),
    ("set", "A", "9", 5),
    ("delete", "A", "9", 5),
    ("set", "A", "10", None),
    ("delete", "A", None, None),
    ("SET", "A", "a", 1),
    ("forget", "", "a movie that is ignored", 3),
    ("forget", None, None, None),
    ("forget", "forgetful", None, None),
    ("forget", "forgetful", None, None),
    ("delete", "nobody", "a", None),
    ("set", "flat0", "same1", 7),
]

QUANTITIES = [
    2.9,
    -0.5,
    None,
    float("nan"),
    float("inf"),
    2.0**31,
    -(2.0**31),
    2.0**31 - 1,
    2.0,
]


def _build_edge_case_rows():
    lines = [(name, line) for name, log in LOGS.items() for line in log]
    messages = [(-1000 + n, *message) for n, message in enumerate(MESSAGES)]
    edits = [(-1000 + n, *edit, at(days=-n)) for n, edit in enumerate(EDITS)]
    return {
        "ratings": RATINGS,
        "rating_lines": [(-1000 + n, *line) for n, line in enumerate(lines)],
        "stored_histories": HISTORIES,
        "rating_feed": messages * 2,
        "rating_edits": edits[::-1] * 2,
        "movies": [
            ("a", None, None, ["Drama", "Drama", None, "drama", "Comedy"]),
            ("A", " padded ", 1999, [None, "Comedy", "Drama"]),
            ("huge", "Huge", 2000, ["Drama"]),
            ("tiny", "Tiny", 2000, [""]),
            ("7", "Seven", None, []),
            ("007", "Seven", None, None),
            ("never rated", "Unseen", 2001, ["Drama"]),
        ],
        "open_ratings": [(None, None, None, None), ("", "", 99, None)],
        "orders": [(-1, 10), (-2, None)],
        "lineitem": [
            *((-1, 9 + n % 8, quantity) for n, quantity in enumerate(QUANTITIES)),
            (-1, None, 1.0),
            (-2, 9, 1.0),
            (-3, 9, 1.0),
        ],
    }


def copy_with_edge_case_rows(source_dir, target_dir):
    """Copy the input tables from source_dir to target_dir, appending the edge-case rows."""
    for name, extra_rows in _build_edge_case_rows().items():
        table = pq.read_table(
            table_path(source_dir, name), columns=INPUT_TABLES[name].names
        )
        extra_records = [dict(zip(table.column_names, row)) for row in extra_rows]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_records, table.schema)]
        )
        pq.write_table(combined, table_path(target_dir, name))
