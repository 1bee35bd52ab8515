"""Small test corpora. All texts, credentials and personal data are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}

EDGE_CASE_TEXTS = [None, None, "", "", " \t\x0b\x0c\r", "\n\n"]
EDGE_CASE_TEXTS += ["one", "ONE", "12 34", "\x00", "İß🎬 Σ\xa0é"]

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = """
    a anchor b block cohort component count digest hash key kind line lines node original piece
    pool row seed spans statistics ticket token _derived _found __found _KEY _key_hash _picked
""".split()


def generate_text(
    seed, num_words: int, syllables: str = "ta re mi lo ku sen dor vi pa nel é"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def arrow_table(name: str, rows) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, name: str, rows):
    """Build a DataFrame from tuples of a table's leading columns, or from an ID-to-text dict."""
    tuples = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(arrow_table(name, tuples))


def write_tables(folder: Path, tables: dict) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(SCHEMAS[name]))
    return [tuple(row.values()) for row in table.to_pylist()]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a corpus that exercises every operator.

    About a third of the documents are exact or near duplicates of a single text.
    """
    base_text = generate_text("base", 120)
    boilerplate = generate_text("notice", 12)
    item_text = generate_text("item", 14)
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 40_000), "ab" * 2_000, "x" * 5_000]
    texts += [base_text] * 15 + [
        replace_random_words(base_text, 1 + n % 3, n) for n in range(15)
    ]
    texts += [
        f"{generate_text(n, 30)}\n{' ' * n}{[boilerplate, boilerplate.title()][n % 2]}\r"
        for n in range(12)
    ]
    texts += [
        f"{generate_text(n, 20)} {item_text.replace(' ', ', ')}! {generate_text(-n, 9)}"
        for n in range(20, 24)
    ]
    texts += [generate_text(n, 40).upper().replace(" ", "!! ") for n in range(30, 50)]
    texts += [
        f'🎬 Token="{"5f" * 10}" AKIA{"Q7" * 8}, ask jo.1@example.org or 10.1.2.3',
        "é" * 199,
    ]
    ids = random.Random(1).sample(range(-50, 1000), len(texts) - 1) + [2**62]
    langs = ["xx", "yy", None]
    sources = ["hot", "hot", "b", "B", "é", None]
    vectors = [
        [1, 0],
        [1, 0],
        [2, 0],
        [1, 0.3],
        [1, 0.7],
        [0, 1],
        [1, 0, 0],
        [0, 0],
        [],
        None,
    ]
    vectors += [
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
        [1e-30, 0],
        [3e38, 3e38],
    ]
    labeled_vectors = [
        (vector, label) for vector in vectors for label in (1, 1, 2, None)
    ]
    return {
        "documents": [(i, t, langs[i % 3], sources[i % 6]) for i, t in zip(ids, texts)],
        "labels": [
            (i, int("!!" not in str(t)) if i % 7 else None) for i, t in zip(ids, texts)
        ],
        "benchmark": [
            (9, item_text),
            (10, item_text),
            (10, item_text),
            (2, "One"),
            (3, None),
            (4, "?"),
        ],
        "embeddings": [(vec_id, *row) for vec_id, row in enumerate(labeled_vectors)],
    }
