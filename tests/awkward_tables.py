"""Small versions of the standard tables that cover edge cases. All data is synthetic."""

import json
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.tables import SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
LARGE_ID = 2**53 + 1
BOM = "\N{BYTE ORDER MARK}"


def march_timestamp(day, hour=12, minute=0, second=0, microsecond=0):
    return datetime(2024, 3, day, hour, minute, second, microsecond)


def numbered(rows):
    return [(line_id, *row) for line_id, row in enumerate(rows, start=-1)]


def make_tweet_json(tweet_id, **overrides):
    defaults = {
        "createdAt": "Mar 10, 2024 2:30:00 AM",
        "id": tweet_id,
        "text": "plain",
        "inReplyToStatusId": -1,
        "retweetCount": 1,
        "urlEntities": [],
        "user": {"id": 1, "screenName": "ann", "lang": "en"},
    }
    return json.dumps(defaults | overrides)


def make_tweet_row(
    tweet_id,
    reply_to_id=None,
    user_id=1,
    name="ann",
    at=march_timestamp(5),
    body="a b",
    tags=(),
    to=(),
):
    author = name and {
        "screen_name": name,
        "lang": None,
        "followers_count": 1,
        "is_verified": True,
    }
    return (
        tweet_id,
        at,
        user_id,
        author,
        body,
        reply_to_id,
        3,
        tags and list(tags),
        to and list(to),
    )


TEXT_LINES = [
    ("a/one.txt", f"{BOM}The cat,  the\tcat\x0bThe\x0cend"),
    ("a/one.txt", ""),
    ("a/one.txt", " \t "),
    ("a/one.txt", "carriage\rreturn line\nfeed\n"),
    (
        "a/one.txt",
        "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} é e\N{COMBINING ACUTE ACCENT}",
    ),
    ("a/two.txt", "😀 ￿ z y x w v u t s r q (a,1) \x1c"),
    ("a/two.txt", "again again again"),
    ("a/two.txt", "again again again"),
    ("b/blank.txt", ""),
    ("loose.txt", "alone"),
    ("/rooted.txt", "long " * 3000 + "w" * 5000),
]

CSV_LINES = [
    *(
        ("good.csv", line)
        for line in (f"{BOM}1,2", '009,"-1"', '"+5",-0', "7", "7", "-6,-5,0")
    ),
    ("good.csv", f"{INT_MIN},{INT_MAX - 1},{'0' * 50}3"),
    ("wide.csv", ",".join(['"1"', "-2"] * 10_000)),
    *(("range.csv", line) for line in (f"1,{INT_MAX}", str(INT_MIN - 1), "9" * 60)),
    *(("bad.csv", line) for line in ("", BOM, BOM * 2 + "1", " ", "1 ")),
    *(("bad.csv", line) for line in ("a,b", "1.5", "1e3", "1,", ",1")),
    *(
        ("bad.csv", line)
        for line in ('"1', '""1""', '"1,2"', "1\n", "1\r", "1\t2", "+", "٣")
    ),
]

KV_PAIRS = [
    *[("big", INT_MAX)] * 3,
    *[("small", INT_MIN)] * 4,
    *(
        ("half", -5),
        ("half", -6),
        ("", 0),
        (" a", 1),
        ("A", 2),
        ("a", 3),
        ("(é,\t\n😀)", 4),
    ),
    *((None, 9), ("no value", None), (None, None)),
]

PEOPLE = [
    *(
        (1, 'quote " slash / back \\', 30),
        (2, "\b\t\n\f\r\x00\x1f\x7f", 1),
        (3, None, 120),
    ),
    *(
        (4, "", 121),
        (5, " é😀\N{LINE SEPARATOR} ", 41),
        (6, "twin", 0),
        (7, "twin", INT_MAX),
    ),
    *((10, "ten", 33), (11, "eleven", 18), (-7, "minus", -1)),
    *((500, "no vertex", 50), (900, "x", 7)),
]

TWEET_LINES = [
    make_tweet_json(LARGE_ID, text='é "😀" \\ \n'),
    make_tweet_json(
        LARGE_ID, text=None, retweetCount="100+", createdAt="Feb 30, 2024 1:02:03 PM"
    ),
    make_tweet_json(1, retweetCount=70),
    make_tweet_json(1, retweetCount=None),
    make_tweet_json(2, retweetCount=80, createdAt="Mar 10, 2024 12:00:00 AM"),
    make_tweet_json(
        LONG_MAX, user="gone", text=5, createdAt="Mar 10, 2024 12:00:01 PM"
    ),
    make_tweet_json(
        LONG_MIN, user={"id": "1", "screenName": 7, "lang": ["en"]}, retweetCount=1.0
    ),
    make_tweet_json(-1, createdAt="2024-03-27T10:11:12Z", inReplyToStatusId=LARGE_ID),
    make_tweet_json(-2, place={"at": [[1.5]]}),
    *(
        make_tweet_json(invalid_id)
        for invalid_id in (None, "12", 1.0, 2**63, True, [1])
    ),
    make_tweet_json(50)[:-9],
    make_tweet_json(51) + " and more",
    make_tweet_json(52) + make_tweet_json(53),
    f"[{make_tweet_json(54)}]",
    ' {"id" :\r\n55, "sometimes": ""}\t',
    '{"ID": 56, "sometimes": 3, "notice": {"id": 57}, "nothing": {}}',
    *("", " \t", "\x0c", "null", "7", "{}", "connection closed"),
]

TWEETS = [
    *[make_tweet_row(1, tags=("x", "y", "x", None), to=("bob", "bob", "ann", None))]
    * 3,
    make_tweet_row(
        2,
        1,
        2,
        "bob",
        march_timestamp(10, 2, 59, 59),
        "a  A\ta",
        ("X", "y", "z"),
        ("Ann",),
    ),
    make_tweet_row(
        3, 2, None, None, march_timestamp(10, 3), None, ("y", "z"), ("nobody",)
    ),
    make_tweet_row(4, 404, 3, "cy", None, "", ("😀", "￿", "é"), None),
    make_tweet_row(5, 5, 404, at=datetime(1969, 12, 31, 23), tags=("alone", "alone")),
    *(
        make_tweet_row(6, 7, tags=None),
        make_tweet_row(7, 6, to=(None,), name="dee"),
        make_tweet_row(8, 7, tags=(None,)),
    ),
    *(
        make_tweet_row(n, n - 1, 2, body=f"w{n}", tags=(f"t{n % 7}", f"t{n % 3}"))
        for n in range(100, 121)
    ),
    *(make_tweet_row(n, 1) for n in range(200, 210)),
]

LINK_LINES = [
    (march_timestamp(4), "a/:a/1,a/1,a/,b/,,a/2,"),
    (march_timestamp(9), "a/:a/1,b/x,gone/1"),
    (march_timestamp(31), "a/:a/1,b/x"),
    *(
        (None, "a/1:a/,b/x"),
        (None, "a/1:a/2"),
        (march_timestamp(5), "a/2:a/1"),
        (march_timestamp(5), "a/2:"),
    ),
    *(
        (march_timestamp(6), line)
        for line in ("b/:b/x,B/x, b/x", "b/x:b/,dead", "x,y:a/", " :a/", "only:")
    ),
    *(
        (march_timestamp(7), line)
        for line in ("", " \t", "no colon", "two:colons:here", ":no source", "a::")
    ),
    *((march_timestamp(8), f"chain/{n or ''}:chain/{n + 1}") for n in range(13)),
    *(
        (march_timestamp(8), line)
        for line in ("ring/1:ring/2", "ring/2:ring/1", "😀:a/", "￿:a/")
    ),
    *((march_timestamp(31, 1), f"fan/{n}:a/") for n in range(1003)),
]

# Two cliques with a bridge, a hub, a chain, and weights whose products overflow 64 bits.
EDGES = [
    *((a, b, 2 * 10**9) for a, b in combinations((1, 2, 3, 4), 2)),
    *((b, a, 10**9) for a, b in combinations((5, 6, 7, -7), 2)),
    *(
        (4, 5, 10**9),
        (5, 4, 1),
        (5, 4, 1),
        (1, 1, 10**9),
        (40, 40, 5),
        (LONG_MIN, LONG_MAX, 10**9),
    ),
    *((leaf, 10, 10**9) for leaf in (1, 6, 11, 12, 13, 14, 15)),
    *((n, n + 1, 10**9) for n in range(15, 20)),
]

EDGE_LINES = [
    *(f"{src}\t{dst} {weight}" for src, dst, weight in EDGES),
    *(
        " +001 \x0b 0002\r",
        "2\n1",
        "",
        " \t",
        "# a comment",
        "source\ttarget",
        "1",
        "1 2 3 4",
    ),
    *(
        "1 2 0",
        "1 2 -3",
        "1.0 2",
        f"{2**63} 1",
        f"1 2 {2**63}",
        "1,2",
        "1\x012 3",
        f"{BOM}1 2",
    ),
]

GRAPH_EDGES = [
    *(
        (*edge, march_timestamp(4) + timedelta(hours=19 * n))
        for n, edge in enumerate(EDGES)
    ),
    *(
        (1, 2, 1, march_timestamp(10, 2, 30)),
        (1, 2, 1, march_timestamp(10, 2, 30)),
        (2, 3, 1, None),
        (41, 42, 1, None),
    ),
    *((50, 51, weight, march_timestamp(31)) for weight in (None, 0, -1, -1)),
]

GRAPH_VERTICES = [
    *((vertex, 1) for vertex in (1, 2, 3, 4, 17, 19, 20, 900)),
    *(
        (5, 777),
        (6, 777),
        (7, None),
        (11, 12),
        (12, None),
        (13, 10),
        (15, 10),
        (901, None),
    ),
]

VERTEX_UPDATES = [
    *(
        (1, 1, 777, march_timestamp(9)),
        (2, 1, 5, march_timestamp(8)),
        (3, 2, 8, march_timestamp(9)),
        (4, 2, None, march_timestamp(9)),
    ),
    *[(5, 3, 1, march_timestamp(9))] * 4,
    *(
        (6, 7, None, march_timestamp(9)),
        (7, 404, 1, march_timestamp(9)),
        (8, 405, None, march_timestamp(9)),
    ),
    *(
        (9, 11, 1, march_timestamp(10, 2, 30)),
        (10, 11, 777, march_timestamp(10, 3, 10)),
    ),
]

ROWS_BY_TABLE = {
    "text_lines": numbered(TEXT_LINES),
    "csv_lines": numbered(CSV_LINES),
    "kv_pairs": KV_PAIRS,
    "people": PEOPLE,
    "tweet_lines": numbered(
        (march_timestamp(10, 12, 0, 0, 500_000), line) for line in TWEET_LINES
    ),
    "tweets": TWEETS,
    "link_lines": numbered(LINK_LINES),
    "edge_lines": numbered((line,) for line in EDGE_LINES),
    "graph_edges": GRAPH_EDGES,
    "graph_vertices": GRAPH_VERTICES,
    "vertex_updates": VERTEX_UPDATES,
}


def write(output_dir, rows_by_table):
    """Write every standard table as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
