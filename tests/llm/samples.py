"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.struct({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r"),
    (None, "a row without an id"),
    (None, None),
    (903, "a row that comes twice over"),
    (903, "a row that comes twice over"),
    (904, "one id with this text"),
    (904, "and with another one as well"),
    (905, "NUL \0 and no-break\u00a0space, ÄÖÜ İ 漢字 😀 e\u0301"),
]


def words(seed, count):
    """Generate `count` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(seed, count):
    """Generate text from `count` random words interspersed with stop words and punctuation."""
    rng = random.Random(seed)
    templates = ("{}", "{}", "the {}", "of {}", "and {},", "{}.")
    return " ".join(rng.choice(templates).format(word) for word in words(seed, count))


def documents(spark, rows):
    """Build a DataFrame of (doc_id, text) rows with at most two partitions."""
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, DOCUMENT_SCHEMA))
    ).coalesce(2)


def in_any_order(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
