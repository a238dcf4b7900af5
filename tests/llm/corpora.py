"""Small test corpora. All texts and vectors are synthetic."""

import math
import random
from collections import defaultdict

from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id node parent row document content size copy times rank score spans ids decoded fingerprint component_id"
    " lang_pred vector position count taken target trusted a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "1234 !?",
    "nul\x00inside and no\xa0break\u2003wide\x1cseparator\x85next",
    "İstanbul ΟΔΥΣΣΕΥΣ ǅ e\u0301 😀 漢字 한글",
    "x" * 100_000,
    "again " * 30_000,
]
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def generate_text(seed, num_words=60, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark, texts):
    """Build a multi-partition DataFrame from (doc_id, text) pairs or plain texts, which get IDs from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def reference_connected_components(nodes, edges):
    """Map each node to its connected component using depth-first search."""
    neighbours, components = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components
