"""Small test corpora and shared helpers. All texts are synthetic."""

import os
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeweir.llm.queries import END_ID, VOCABULARY_FILE
from lakeweir.sources.local import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, label int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

_SYLLABLES = ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se"]
WORDS = _SYLLABLES + [first + second for first in _SYLLABLES for second in _SYLLABLES]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row draw size share target copies taken source_key _key _salt _range block shard held_out score predicted keep "
    "node identity first digest origin start length offset lap row_no key label paragraph ngrams license scope filter "
    "point place rank is_query count attributes"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " É é É no-break space \U0001f600 İ ΟΔΟΣ é ",
    "nul\x00byte <|endoftext|> </s> it's 1,234.5\x1f\x85",
    "x" * 3000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [float("nan")] + [1.0] * 7,
    [float("-inf")] + [1.0] * 7,
]


def make_prose(seed, n_words, vocabulary=WORDS):
    """Generate sentences with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        vocabulary, [1 / (rank + 2) for rank in range(len(vocabulary))], k=n_words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0] for word in words
    ).strip()


def make_spam(seed):
    """Generate a single line of uppercase words with exclamation marks."""
    return " ".join(
        f"{word.strip('.,').upper()}!!" for word in make_prose(seed, 150).split()
    )


def make_toxic_text(
    seed, n_words, toxic_terms=("grotwizzle", "snarglefop", "blitherquonk")
):
    """Generate prose with three nonsense words inserted as placeholders for toxic terms."""
    rng = random.Random(seed)
    words = make_prose(seed, n_words).split(" ")
    for term in rng.choices(toxic_terms, k=3):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def make_edge_case_rows(first_id=1000):
    """Build (ID, text) rows with edge-case and very long texts, a duplicate row, and duplicate, null and negative IDs."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, make_prose("long", 30_000), make_prose("twice", 40)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (first_id, make_prose("same id", 9)),
        (None, make_prose("no id", 25)),
        (None, None),
        (-7, "negative id"),
    ]


def make_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    document_rows = [
        (doc_id, text, None, source[0] if source else None, text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, document_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b`c"]
            if name not in df.columns
        }
    )


def split_words(text):
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return [word.decode() for word in (text or "").encode().lower().split()]


def vocabulary_path(name=VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text, name=VOCABULARY_FILE):
    """Encode the full text directly with the tokenizer and append END_ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, END_ID]


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def assert_native(df, capsys):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(df, capsys)
    )


def reference_connected_components(adjacency, ids):
    """Label each node of a symmetric adjacency matrix with its component's minimum ID, or None if all are null."""
    labels = {}
    for start in range(len(ids)):
        component, frontier = {start}, [] if start in labels else [start]
        while frontier:
            new_neighbors = (
                set(np.flatnonzero(adjacency[frontier.pop()]).tolist()) - component
            )
            component |= new_neighbors
            frontier += new_neighbors
        min_id = min(
            (ids[node] for node in component if ids[node] is not None), default=None
        )
        labels = dict.fromkeys(component, min_id) | labels
    return [labels[node] for node in range(len(ids))]


def is_valid_vector(vector):
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )
