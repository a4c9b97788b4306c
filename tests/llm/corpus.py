"""Helpers for building and reading small test corpora. All text in this directory is synthetic."""

import random
import re

import pyarrow.parquet as pq

from rooftree.runtime.session import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa zé nü".split()


def generate_text(seed, n_words):
    """Generate deterministic text from random pseudo-words. Texts with different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts):
    """Build a DataFrame from a {doc_id: text} dict or (doc_id, text) pairs.

    The extra columns deliberately collide with column names used by the operators.
    """
    rows = [
        (doc_id, text, "x", 1, 2.0, "y", 3)
        for doc_id, text in (texts.items() if isinstance(texts, dict) else texts)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "doc_id long, text string, words string, start int, score double, row string, kept int",
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def stored(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_stored_texts(data_dir):
    return {row["doc_id"]: row["text"] or "" for row in stored(data_dir)}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
