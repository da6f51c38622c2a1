"""Synthetic documents and pure-Python reference implementations for several operators."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12345 -- 678!",
    "\u00a0no\u00a0break \u2003 em  space\r\nwindows\x1c\x85 ",
    "e\u0301 and é, ΟΔΟΣ İstanbul Straße \u0301alone",
    "\U0001f35c\U0001f35c 拉面很好吃 \x00 nul",
    "don't WE'LL it's''s 1,000.50 a.b,c ...",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "o" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "key",
        "place",
        "run",
        "count",
        "host",
        "line",
        "boilerplate",
        "kept_lines",
        "spans",
        "spans_key",
    ),
    *(
        "_salt",
        "rank",
        "label",
        "draw",
        "digest",
        "group",
        "text_hash",
        "tokens",
        "n_removed",
        "a.b",
    ),
]


def generate_text(seed, n_words, vocab_size=5_000):
    """Generate random text in which word 5-grams almost never repeat."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def read_rows(data_dir, table_name):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def shingles(text, n=5):
    """Return the set of word n-grams in ``text``. Non-empty text with fewer than ``n`` words is one shingle."""
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, 1))
        if words
    }


def jaccard(left, right):
    """Return the Jaccard similarity of two sets, or 0 if both are empty."""
    return len(left & right) / max(len(left | right), 1)


def build_expected_clusters(ids, edges):
    """Return ``id, n_links, class_id, kept`` rows for the connected components of ``ids`` and distinct ``edges``."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    cluster_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += neighbors[node]
    return [
        (node, len(neighbors[node]), cluster_ids[node], cluster_ids[node] == node)
        for node in ids
    ]
