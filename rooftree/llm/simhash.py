"""Near-duplicate detection with SimHash, using an inverted index on (byte position, byte value).

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. Candidate pairs from the index
are filtered on this minimum number of matching bytes, then verified by their exact Hamming distance.

A single-byte key would match 1/256 of the corpus, so each index key combines several byte positions, chosen so that
any 8 - d positions contain one such set. Identical fingerprints are indexed once, long posting lists are split into
tiles for separate tasks, and each task emits a spanning forest of its matches rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rooftree.llm.batches import configure_arrow_batch_size, iter_text_slices
from rooftree.llm.frames import (
    TEXT_KEY,
    choose_num_buckets,
    pack_keyed_rows,
    select_keyed_texts,
    deduplicate_keyed_rows,
)
from rooftree.operators.graphs import connected_components
from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_POSTINGS_PER_BUCKET = 250_000
# Maximum average posting list length from random collisions.
_MAX_COLLISION_ROWS = 256


def fingerprint(text: bytes, width: int) -> int:
    """Compute the SimHash: the bitwise majority of the XXH64 hashes of a text's ASCII-lowercased word shingles.

    A text with fewer than `width` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(width, len(words))))),
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    while digests := [
        xxhash.xxh64_digest(shingle, _SEED)
        for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(digests), dtype=np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(digests)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def compute_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """Return `doc_id`, `text_hash` and `fingerprint` (a signed long) for each row with a non-null id."""

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                [fingerprint(text, width) for text in texts.to_pylist()], pa.int64()
            )

    configure_arrow_batch_size(docs.sparkSession)
    return select_keyed_texts(docs).select(
        *TEXT_KEY, simhash(col("text").cast("binary")).alias("fingerprint")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Add `component_id`: the smallest `doc_id` reachable through edges of Hamming distance at most `max_distance`.

    `key_bytes` is the number of byte positions per index key (by default from `choose_key_bytes`), and posting lists
    longer than `tile_rows` are split. Both affect only performance. Texts with no words are grouped like any others,
    and duplicate rows are preserved.
    """
    if not 0 <= max_distance < 8 or (key_bytes is not None and key_bytes < 1):
        raise ValueError(
            "Only distances from 0 to 7 guarantee a shared byte, and a list needs at least one"
        )
    fingerprints = materialize(fingerprints.drop("component_id"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    n_nodes = nodes.count()
    masks = build_index_masks(8 - max_distance, key_bytes or choose_key_bytes(n_nodes))
    n_buckets = choose_num_buckets(
        fingerprints.sparkSession, n_nodes * len(masks), _POSTINGS_PER_BUCKET
    )
    edges = (
        _build_tiled_postings(nodes, masks, tile_rows)
        .groupBy(pmod("tile", n_buckets))
        .applyInArrow(
            lambda postings: _find_spanning_edges(postings, max_distance),
            "node long, root long",
        )
    )
    # Most documents are singleton components and need no row in the lookup table.
    grouped = nodes.join(connected_components(edges), "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    components = materialize(
        grouped.select("fingerprint", coalesce("root", "node").alias("component_id"))
    )
    labelled = lookup_join(fingerprints, components, ["fingerprint"], "left")
    return labelled.select(
        *fingerprints.columns, coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Rows with a null id are always kept.

    Duplicate rows are collapsed to one. Different texts that share an id are grouped by their own fingerprints, so
    each is kept if that id is the smallest in its component.
    """
    grouped = group_fingerprints(compute_fingerprints(docs, width), max_distance)
    counts = grouped.groupBy(
        *TEXT_KEY, (col("doc_id") == col("component_id")).alias("leads")
    ).count()
    duplicates = materialize(counts.filter("NOT leads OR count > 1"))
    canonical = lookup_join(
        pack_keyed_rows(docs),
        duplicates.filter("NOT leads").select(*TEXT_KEY),
        TEXT_KEY,
        "left_anti",
    )
    return deduplicate_keyed_rows(
        canonical, duplicates.filter("leads").select(*TEXT_KEY)
    )


def choose_key_bytes(n_fingerprints: int) -> int:
    """Return the smallest index key size, at least three bytes, that keeps random collisions per posting list low.

    Each extra byte multiplies the postings by a small factor but makes the lists 256 times shorter. This pays off at
    a few billion fingerprints, where comparisons within the lists of three-byte keys would dominate the cost.
    """
    return next(
        n_bytes
        for n_bytes in range(3, 9)
        if n_fingerprints <= _MAX_COLLISION_ROWS * 256**n_bytes
    )


def build_index_masks(min_shared_bytes: int, key_bytes: int) -> list[int]:
    """Build byte-position bit masks by greedy set cover, so that any `min_shared_bytes` positions contain one mask."""
    candidates = [
        set(positions)
        for positions in combinations(range(8), min(key_bytes, min_shared_bytes))
    ]
    uncovered, masks = [
        set(positions) for positions in combinations(range(8), min_shared_bytes)
    ], []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= shared for shared in uncovered),
        )
        uncovered = [shared for shared in uncovered if not best <= shared]
        masks.append(
            int.from_bytes(
                bytes(255 * (position in best) for position in range(8)), signed=True
            )
        )
    return masks


def _build_tiled_postings(
    nodes: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Assign postings to tiles. A short list is one `tile`; a long one is sliced, with a tile per pair of slices."""
    index_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    postings = nodes.withColumn("list", explode(array(*index_keys)))
    slice_counts = postings.groupBy("list").agg(
        ceil(count("*") / tile_rows).alias("slices")
    )
    sliced = lookup_join(
        postings, materialize(slice_counts.filter("slices > 1")), ["list"], "left"
    ).fillna({"slices": 1})
    slice_id = pmod(xxhash64("fingerprint"), "slices")
    return sliced.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    ).select(
        xxhash64("list", least(slice_id, "other"), greatest(slice_id, "other")).alias(
            "tile"
        ),
        "fingerprint",
        "node",
    )


def _find_spanning_edges(postings: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the matches, comparing the postings in each tile at offset 1, then 2, and so on."""
    postings = postings.sort_by("tile")
    tiles = postings["tile"].to_numpy()
    fingerprints = postings["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(postings["node"].to_numpy(), return_inverse=True)
    parents = np.arange(len(nodes))
    left = np.arange(len(tiles))
    offset = 0
    while left.size:
        offset += 1
        left = left[left + offset < len(tiles)]
        left = left[tiles[left] == tiles[left + offset]]
        differences = fingerprints[left] ^ fingerprints[left + offset]
        shared_bytes = np.bitwise_count(
            (differences.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = left[
            candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        ]
        _union_sets(parents, node_indices[matches], node_indices[matches + offset])
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes[non_roots], "root": nodes[_find_roots(parents, non_roots)]}
    )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while left.size:
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, members: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        grandparents := parents[parents[members]], parents[members]
    ):
        parents[members] = grandparents
    return grandparents
