"""Incremental token counts that are updated after edits without re-encoding whole documents.

A BPE tokenizer first splits text into pre-tokens and never merges across them. Each document is therefore split into
segments at pre-token boundaries and stored with a segment tree of their lengths and token counts. An edit looks up
the affected segments in the tree, re-encodes only those, and updates the sums in their ancestor nodes.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rooftree.llm.batches import iter_text_slices
from rooftree.llm.expressions import null_to_empty

# Pre-tokenization pattern for GPT-2 style vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whitespace after a non-whitespace character is always a pre-token boundary, regardless of the surrounding text.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")

_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_TREE_DDL = "struct<chars: array<int>, tokens: array<int>>"

# A segment's (code point count, token count).
Leaf = tuple[int, int]


@dataclass
class SegmentTree:
    """Sums over segments, laid out as a heap: node 1 is the root, and node n is the sum of nodes 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + list(leaves) + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        tree._sum_above(width, 2 * width - 1)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing a code point and its start offset, or the outermost leaf if out of range."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def splice(self, first: int, last: int, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Replace the leaves from `first` through `last` in place, or build a new tree if the new leaves don't fit."""
        n_padding = last - first + 1 - len(leaves)
        if n_padding < 0:
            nodes = list(zip(self.chars, self.tokens))
            return self.over(
                [
                    leaf
                    for leaf in (
                        *nodes[len(nodes) // 2 : first],
                        *leaves,
                        *nodes[last + 1 :],
                    )
                    if leaf[0]
                ]
            )
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(
            *leaves, *[(0, 0)] * n_padding
        )
        self._sum_above(first, last)
        return self

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                sums[first : last + 1] = [
                    sums[2 * node] + sums[2 * node + 1]
                    for node in range(first, last + 1)
                ]


@dataclass(frozen=True)
class TokenCounter:
    """Byte-level BPE token counter using segments of about `segment_chars`. Special tokens count as ordinary text."""

    ranks: Mapping[bytes, int]
    segment_chars: int = 512

    @classmethod
    def from_file(
        cls, path: str | None = None, segment_chars: int = 512
    ) -> "TokenCounter":
        """Load a tiktoken rank file, by default `byte_bpe_50k.tiktoken` in TOKENIZER_DIR. Only the driver needs it."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, segment_chars
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `text`, `n_tokens` and segment `tree`, which can be persisted for later edits.

        Null text becomes an empty string with no tokens. Duplicate rows and rows with a null id are counted as usual.
        """

        @arrow_udf(_TREE_DDL)
        def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            measure_segments = self._measurer()
            for texts in iter_text_slices(batches):
                yield pa.array(
                    [
                        vars(SegmentTree.over(measure_segments(text)))
                        for text in texts.to_pylist()
                    ],
                    _TREE_ARROW_TYPE,
                )

        trees = docs.select(
            "doc_id",
            null_to_empty("text").alias("text"),
            build_trees("text").alias("tree"),
        )
        return trees.withColumn("n_tokens", col("tree.tokens")[1].cast("long"))

    def edit(self, counted: DataFrame, edits: Column) -> DataFrame:
        """Apply each row's array of edits to the `text`, `tree` and `n_tokens` from `count` or a previous `edit`.

        An edit replaces the code points in [`start`, `end`) with `replacement` (null deletes them). Positions refer to
        the unedited text and are clamped to it. If edits overlap, the earlier one ends where the later one starts.
        Null arrays and edits with null positions are ignored. `encoded_chars` is the number of characters re-encoded.
        """
        result_type = pa.struct(
            {"text": pa.string(), "tree": _TREE_ARROW_TYPE, "encoded_chars": pa.int64()}
        )

        @arrow_udf(f"struct<text: string, tree: {_TREE_DDL}, encoded_chars: bigint>")
        def update_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            measure_segments = self._measurer()
            for batch in batches:
                yield pa.array(
                    [
                        (
                            _apply_edits(measure_segments, **record.as_py())
                            if record.is_valid
                            else None
                        )
                        for record in batch
                    ],
                    result_type,
                )

        valid_edits = sort_array(
            F.filter(edits, lambda edit: edit.start.isNotNull() & edit.end.isNotNull())
        )
        rows = counted.select(struct("*").alias("row"), valid_edits.alias("edits"))
        udf_input = when(size("edits") > 0, struct("row.text", "row.tree", "edits"))
        tree = coalesce("new.tree", "row.tree")
        row = (
            col("row")
            .withField("text", coalesce("new.text", "row.text"))
            .withField("tree", tree)
            .withField("n_tokens", tree.tokens[1].cast("long"))
            .withField("encoded_chars", zeroifnull("new.encoded_chars"))
        )
        return (
            rows.withColumn("new", update_rows(udf_input))
            .select(row.alias("row"))
            .select("row.*")
        )

    def _measurer(self) -> Callable[[str], list[Leaf]]:
        encoding = tiktoken.Encoding(
            "segments",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def measure_segments(text: str) -> list[Leaf]:
            leaves, start = [], 0
            while start < len(text):
                # Don't split within the last half segment, so a segment can grow slightly and still fit in one leaf.
                boundary = _SAFE_SPLIT_PATTERN.search(
                    text,
                    start + self.segment_chars,
                    len(text) - self.segment_chars // 2,
                )
                end = boundary.start() if boundary else len(text)
                leaves.append(
                    (end - start, len(encoding.encode_ordinary(text[start:end])))
                )
                start = end
            return leaves

        return measure_segments


def _apply_edits(
    measure_segments: Callable[[str], list[Leaf]],
    text: str,
    tree: dict,
    edits: list[dict],
) -> dict:
    """Apply edits from last to first, so that the offsets of the remaining edits stay valid.

    The text is stored as the original prefix up to `base`, a working `buffer`, and the `suffix_chunks` after the last
    edited region, which no remaining edit can affect. Each edit thus copies only nearby text, not the whole document.
    """
    segments = SegmentTree(**tree)
    edit_limit = len(text)
    encoded_chars = 0
    base, buffer, suffix_chunks = len(text), "", []
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]))[::-1]:
        start = min(max(edit["start"], 0), edit_limit)
        end = min(max(edit["end"], start), edit_limit)
        # Include one character of context on each side so both ends of the region remain pre-token boundaries.
        (first, region_start), (last, last_start) = segments.locate(
            start - 1
        ), segments.locate(end)
        region_end = last_start + segments.chars[last]
        base, buffer = min(base, region_start), text[region_start:base] + buffer
        suffix_chunks.append(buffer[region_end - base :])
        buffer = (
            buffer[: start - base]
            + (edit["replacement"] or "")
            + buffer[end - base : region_end - base]
        )
        region = buffer[region_start - base :]
        segments = segments.splice(first, last, measure_segments(region))
        edit_limit = start
        encoded_chars += len(region)
    edited = "".join([text[:base], buffer, *reversed(suffix_chunks)])
    return {"text": edited, "tree": vars(segments), "encoded_chars": encoded_chars}
