"""Small test corpora and helpers. All texts, including the edge cases, are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Nulls, blanks, duplicate rows and IDs, unusual whitespace, many scripts, and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t \r\n"),
    (4, "It's a Café, isn't it?  They'll say   we're 'sure'.\n\nDone!! "),
    (4, "the same id, another text"),
    (5, "a repeated row"),
    (5, "a repeated row"),
    (None, "a text without an id"),
    (None, None),
    (
        -7,
        "no\u00a0break \u00a0 wide\u3000 space\u2003\n new\u0085 ln\x0b\x0c\x1f\x00 end\u2028 ",
    ),
    (
        8,
        "日本語のテキスト。 한국어, русский. ΟΔΟΣ. İ. \u0958. e\u0301. ﬁ ×. 😀😀 👩‍👩‍👧 𝐀. ▁a ▁▁ b",
    ),
    (9, "<|endoftext|> x<|startoftext|>. <s>a</s> <unk> <0x0A> 12345 3.14 a&b#c;\r\n"),
    (10, "x" * 30_000),
    (11, "ab" * 100 + " " * 300 + "=" * 255 + "\n" * 300),
    (2**62, "one more long word list, " * 20_000),
]

# Invalid, empty, short and identical vectors, duplicate rows, and null IDs and labels.
EDGE_CASE_VECTORS = [
    (-1, None, 1),
    (-2, [0.5, None, 0.1], 1),
    (-3, [math.nan, 0.2], 2),
    (-4, [0.1, -math.inf], 2),
    (-5, [], 1),
    (-6, [0.25], None),
    (-10, [0.3, -0.3, 0.1], 0),
    (-10, [0.3, -0.3, 0.1], 0),
    (-10, [-0.0001, 0.2, 0.2, 0.2], 1),
    (-11, [0.3, -0.3, 0.1], 0),
    (None, [0.1] * 7, None),
    (None, [0.2] * 7, 1),
]

# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row doc text_key keeper tie kept deleted n_words common_words spans blob others number vector
    size weight position code error windows
""".split()


def documents(spark, rows, add_conflicts=True):
    """Create a three-partition DataFrame from (doc_id, text[, lang]) rows."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([(*row, "en")[2] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if add_conflicts
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_embeddings_df(spark, rows):
    """Create a three-partition DataFrame from (vec_id, embedding, label) rows plus extra columns."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def to_fixed_point_rows(rows, scale, dimension):
    """Return the rows with valid vectors, with each vector scaled, floored and zero-padded."""
    return [
        (
            vec_id,
            [math.floor(scale * float(np.float32(x))) for x in vector + [0] * padding],
            label,
        )
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
        for padding in [dimension - len(vector)]
    ]


def read_table_rows(tables, name, *columns):
    table = pq.read_table(f"{tables.folder}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    """Sort rows deterministically for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)
    ]


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def random_text_rows(fragments=None, count=400, max_fragments=30):
    """Generate (doc_id, text) rows from random fragments, by default tokenizer edge cases."""
    fragments = fragments or [
        *"".join(text for _, text in EDGE_CASE_ROWS[9:11]),
        *"   ..,'''stdß\n9#",
    ]
    rng = random.Random(1)
    texts = (
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    )
    return list(enumerate(texts))
