"""Weighted mixing of data sources in blocks with a fixed word count.

Output block slots ("seats") are apportioned to sources using the Sainte-Laguë method: each seat goes to the source with
the highest quotient target / (2k + 1), where k is the number of seats it already has. Consecutive seats form a shard,
so every shard has integer quotas that approximate the weights. Each source then fills its seats with blocks of its
documents, which are reshuffled deterministically for each epoch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rooftree.llm.expressions import WORD_PATTERN, count_of, extract_words
from rooftree.llm.frames import pack_keyed_rows, deduplicate_keyed_rows, with_offsets
from rooftree.operators.ordering import with_global_row_index
from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize
from rooftree.runtime.session import get_shuffle_partitions

# Takes one row per `source`, with its `source_size`, and adds a `weight` column.
WeightFn = Callable[[DataFrame], DataFrame]

_BANDS_PER_PARTITION = 8
_QUOTIENTS_PER_ROW = 1024


@dataclass(frozen=True)
class Mix:
    """The tables that describe a data mix. Sources are identified by `source_key`."""

    sizes: DataFrame
    """One row per `doc_id`, with its `size` in words and the number of input rows with that id (`n_rows`)."""
    targets: DataFrame
    """One row per `source`, with its `source_size`, `weight` and `target` word count."""
    seats: DataFrame
    """One row per output slot (`seat`), with its `shard` and the source `block` assigned to it."""
    pieces: DataFrame
    """The document spans in each `seat`: `n_words` of a `doc_id` starting at `first_word`, in the source's `epoch`."""

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        counts = self.seats.groupBy("shard", "source_key").agg(
            count("*").alias("blocks")
        )
        return lookup_join(counts, self.targets, ["source_key"]).select(
            "shard", "source", "blocks"
        )

    def usage(self) -> DataFrame:
        """Return each document with its source's size and target, and the words sampled across all epochs (`taken`)."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        documents = lookup_join(self.sizes, self.targets, ["source_key"]).join(
            sampled_words, "doc_id", "left"
        )
        return documents.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per `epoch` that samples it, with its first `shard` and word count `taken`.

        These three columns overwrite any existing columns with the same names. If a source's last block ends
        mid-document, the text is truncated there. For duplicate ids, only the row counted in `sizes` is used.
        """
        duplicate_ids = self.sizes.filter("n_rows > 1").select("doc_id")
        unique_docs = deduplicate_keyed_rows(
            pack_keyed_rows(docs),
            duplicate_ids,
            count_of("row.text"),
            col("row.source").cast("string"),
        )
        epoch_usage = self.pieces.groupBy("doc_id", "epoch").agg(
            F.min("shard").alias("shard"), F.sum("n_words").alias("taken")
        )
        words_with_whitespace = extract_words(
            "text", rf"\G\s*+{WORD_PATTERN}(?:\s++\z)?"
        )
        text = array_join(
            F.slice(words_with_whitespace, 1, col("taken").cast("int")), ""
        )
        return (
            unique_docs.drop("epoch", "shard", "taken")
            .join(epoch_usage.hint("merge"), "doc_id")
            .withColumn("text", text)
        )


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFn:
    """Weight sources by name. Unlisted sources, including the null source, get `default_weight`."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default_weight))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(weight) for weight in weights])[
            (col("position") % len(weights)).cast("int")
        ]
        return (
            with_global_row_index(sources, ["source_key"], "position")
            .withColumn("weight", weight)
            .drop("position")
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mix:
    """Build a mix with `volume` times the word count of `docs` (`doc_id`, `text`, `source`).

    Each document is used at most `max_epochs` times. The result is deterministic for a given seed, regardless of row
    order or partitioning. A null source is treated as a regular source, a null weight is treated as zero, and ties
    between quotients go to the source that sorts first. Documents without words are never sampled. Rows are
    deduplicated by id, keeping the longest; rows with a null id are dropped.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or volume < 0:
        raise ValueError(
            "Epochs, blocks and shards must be positive, and the volume not negative"
        )
    sizes = materialize(_compute_document_sizes(docs))
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = weight_fn(sources).withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    targets = _with_targets(materialize(weighted), volume, max_epochs)
    seats = _apportion(targets, block_words, max_epochs).withColumn(
        "shard", _int_div(col("seat"), shard_blocks)
    )
    pieces = _cut_blocks(sizes, block_words, max_epochs, seed).join(
        seats.hint("merge"), ["source_key", "block"]
    )
    return Mix(sizes.drop("source"), targets, seats, pieces)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_counts = docs.select(
        "doc_id", count_of("text").alias("size"), col("source").cast("string")
    )
    longest_per_id = (
        word_counts.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(struct("size", "source")).alias("row"), count("*").alias("n_rows"))
    )
    # Build a non-null join key that sorts the null source last.
    source_key = coalesce(concat(lit("+"), "row.source"), lit("-"))
    return longest_per_id.select(
        "doc_id", "row.*", "n_rows", source_key.alias("source_key")
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate `target` word counts by weight, iteratively redistributing any excess over a source's capacity."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > capacity
        n_capped, capped_words, uncapped_weight, total_words = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
            F.sum("source_size"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (volume * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _apportion(targets: DataFrame, block_words: int, max_epochs: int) -> DataFrame:
    """Assign seats by generating and ranking all candidate quotients. Both steps are parallelized within each source."""
    n_sources, total_words = targets.agg(
        count("*"), zeroifnull(F.sum("target"))
    ).first()
    n_seats = round(total_words / block_words)
    n_partitions = get_shuffle_partitions(targets.sparkSession)
    # Rounding error is under one seat per source, so a source's share of `n_seats + n_sources` is an upper bound.
    max_seats = col("target") * ((n_seats + n_sources) / (total_words or 1))
    available_blocks = ceil(col("source_size") * max_epochs / block_words)
    candidates = targets.filter("target > 0").withColumn(
        "last", least(ceil(max_seats), available_blocks) - 1
    )
    last_in_row = least(col("first") + _QUOTIENTS_PER_ROW - 1, "last")
    quotients = (
        candidates.withColumn(
            "first", explode(sequence(lit(0), "last", lit(_QUOTIENTS_PER_ROW)))
        )
        .repartition(n_partitions, "source_key", "first")
        .select(
            "source_key",
            "target",
            explode(sequence("first", last_in_row)).alias("block"),
        )
        .withColumn("quotient", F.round(col("target") / (2 * col("block") + 1), 9))
        # The cutoff quotient is about `block_words / 2`, so seats are distributed evenly across these bands.
        .withColumn(
            "band",
            floor(
                block_words / 2 * n_partitions * _BANDS_PER_PARTITION / col("quotient")
            ),
        )
    )
    ranked = with_offsets(
        quotients, [], "band", [desc("quotient"), "source_key"], {"seat": lit(1)}
    )
    return ranked.filter(col("seat") < n_seats).select("seat", "source_key", "block")


def _cut_blocks(
    sizes: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents across epochs in seeded random order, and split them at block boundaries."""
    n_bands = get_shuffle_partitions(sizes.sparkSession) * _BANDS_PER_PARTITION
    randomized = (
        sizes.filter("size > 0")
        .select(
            "source_key",
            "doc_id",
            "size",
            explode(lit(list(range(max_epochs)))).alias("epoch"),
        )
        .withColumn(
            "draw",
            shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 11) / 2**53,
        )
        .withColumn("band", col("epoch") * n_bands + floor(col("draw") * n_bands))
    )
    doc_offsets = with_offsets(
        randomized,
        ["source_key"],
        "band",
        ["epoch", "draw", "doc_id"],
        {"start": col("size")},
    )
    start = col("start")
    end = col("start") + col("size")
    block_start = col("block") * block_words
    blocks = sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    return doc_offsets.withColumn("block", explode(blocks)).select(
        "source_key",
        "block",
        "doc_id",
        "epoch",
        (greatest(start, block_start) - start).alias("first_word"),
        (least(end, block_start + block_words) - greatest(start, block_start)).alias(
            "n_words"
        ),
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
