"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "two words",
    "ÄÖ Three Words",
    "no break em\x1cseparator\x85next line",
    "\x00 nul \x00\x00",
    "  spaces   around ▁ markers▁▁and at the end  ",
    "windows\r\nlines\r\n\r\nwindows\r\n",
    "漢字とかな、句読点。 😀 emoji 😀 <s> </s> <unk> ﬁ",
    "echo " * 400,
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size offset key words lines parts features site host path fingerprint node shard slot count "
    "copies winner document position digest block bucket ids spans items nos _block _amount a b"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    parts = []
    for _ in range(n_words):
        word_id = int(vocab_size ** rng.random())
        parts.append(
            "".join(
                "ta ri on es mu ka le di so ne".split()[int(d)] for d in str(word_id)
            )
        )
        parts.append(rng.choices([" ", ". ", ".\n"], [90, 7, 3])[0])
    return "".join(parts[:-1]) + "."


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after ``n_edits`` random word replacements."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(1000)}"
    return " ".join(tokens)


def generate_mixed_texts(seed: int = 0) -> dict[int, str | None]:
    """Generate prose, exact and near duplicates, and each edge case twice, keyed by random IDs."""
    rng = random.Random(seed)
    originals = [generate_prose(rng, rng.choice([5, 30, 200, 600])) for _ in range(40)]
    duplicates = [
        replace_random_words(rng, rng.choice(originals), rng.choice([0, 1, 2, 6]))
        for _ in range(60)
    ]
    texts = [*originals, *duplicates, *EDGE_CASE_TEXTS * 2, generate_prose(rng, 30_000)]
    return dict(zip([2**40, *rng.sample(range(-500, 5000), len(texts))], texts))


def create_documents_df(spark, texts, sources=("a", "b", None), partitions=3):
    """Create a documents DataFrame from ``{doc_id: text}`` or pairs, with round-robin sources."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ("en", None)[i % 2],
            "source": sources[i % len(sources)],
            "n_chars": text and len(text) or None,
        }
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def by_id(rows, key="doc_id"):
    """Collect a DataFrame into a dict indexed by ``key``, asserting that keys are unique."""
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected)
    return rows_by_key


def reference_connected_components(nodes, edges):
    """Map each node to its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def get_physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
