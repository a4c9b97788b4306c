"""PII detection by pattern bootstrapping: context patterns learned from known identifiers are used to find new ones.

Seeds are entities that can be recognized by format alone. Their adjacent words become lexical patterns, such as a
number after "call". Confidence propagates iteratively over a bipartite graph of patterns and identifiers: a pattern is
scored by the identifiers it matches, and an identifier by its best pattern.
See Agichtein and Gravano, "Snowball" (2000).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    reverse,
    size,
    struct,
    transform,
    when,
)

from rooftree.llm.entities import (
    PII_RECOGNIZERS,
    SECRET_RECOGNIZER,
    Recognizer,
    spans_to_edits,
    has_digit,
    find_entity_spans,
)
from rooftree.llm.expressions import (
    SubstringFn,
    apply_text_edits,
    let,
    shingles,
    with_fast_substring,
    extract_words,
)
from rooftree.llm.frames import TEXT_KEY, pack_keyed_rows, select_keyed_texts
from rooftree.operators.skew import lookup_join
from rooftree.runtime.scratch import materialize

# Candidate identifiers: six or more characters including a digit or "@", optionally with space-separated digit groups.
_CANDIDATE_RECOGNIZER = Recognizer(
    "unknown",
    r"(?<![A-Za-z0-9._@/-])(?:\+|\((?=[0-9]++\)\x20?[0-9]))?[A-Za-z._/-]*+[0-9@][A-Za-z0-9]*+"
    r"(?:[._@/-][A-Za-z0-9]++|(?<=[0-9])[\x20()]{1,2}[0-9][A-Za-z0-9]*+)*+",
    lambda text: text.contains("@") | has_digit(text),
    lambda value: length(value) >= 6,
)
_CONTEXT_CHARS = 80
# Number of non-adjacent token positions used as the baseline when computing a pattern's lift.
_FAR_TOKEN_POSITIONS = 3


@dataclass(frozen=True)
class Extraction:
    spans: DataFrame
    """One row per detected span: `doc_id`, `kind`, `start`, `end`, `confidence`, a `seed` flag and `text_hash`."""
    patterns: DataFrame
    """Each trusted `pattern` with its `kind` and `confidence`."""

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all rows and columns of `docs`, with each detected span replaced by a placeholder such as `<EMAIL>`.

        Texts with no spans, including nulls, are unchanged. Texts that share an id are redacted independently.
        """
        spans_by_text = self.spans.groupBy(*TEXT_KEY).agg(
            collect_list(struct("start", "end", "kind")).alias("finds")
        )
        joined = pack_keyed_rows(docs).join(spans_by_text, TEXT_KEY, "left")
        # Rows with a null id never match the join, so fall back to format-based detection.
        fallback_spans = transform(
            find_entity_spans("row.text"), lambda span: span.dropFields("value")
        )
        edits = spans_to_edits(
            when(col("doc_id").isNull(), fallback_spans).otherwise(col("finds"))
        )
        return joined.withColumn(
            "row",
            col("row").withField("text", apply_text_edits(col("row.text"), edits)),
        ).select("row.*")


@dataclass(frozen=True)
class PatternBootstrapper:
    """Learns context patterns from seed entities and uses them to discover more identifiers.

    A pattern is trusted for an entity kind if it meets three thresholds:

    - It matches at least `least_support` distinct known identifiers of that kind.
    - Their confidence, averaged over its known matches of all kinds, is at least `least_confidence`.
    - It occurs at least `least_lift` times as often adjacent to an identifier as a few tokens away. This filters out
      words that are common everywhere.

    Values that are still unclassified do not affect a pattern's support or confidence.
    """

    seeds: Sequence[Recognizer] = (*PII_RECOGNIZERS, SECRET_RECOGNIZER)
    iterations: int = 3
    least_support: int = 4
    least_confidence: float = 0.6
    least_lift: float = 10.0

    def extract(self, docs: DataFrame) -> Extraction:
        """Find all seeds and every occurrence of each discovered identifier, with or without its context pattern.

        Null and empty texts yield no spans, duplicate rows have no effect, and rows with a null id are dropped.
        """
        if self.iterations < 1:
            raise ValueError("Bootstrapping takes at least one iteration")
        mentions = materialize(self._mentions(docs))
        is_seed = col("kind") != _CANDIDATE_RECOGNIZER.kind
        seeds = mentions.filter(is_seed).withColumn("confidence", lit(1.0))
        edges = materialize(self._edges(mentions))
        known = materialize(_select_best_prediction(seeds))
        n_known = known.count()
        for _ in range(self.iterations):
            patterns = materialize(
                self._trusted_patterns(
                    lookup_join(edges, known, ["value"], lookup_rows=n_known)
                )
            )
            predictions = lookup_join(edges, patterns, ["pattern"]).select(
                *known.columns
            )
            known = materialize(_select_best_prediction(predictions.unionByName(known)))
            prev_n_known = n_known
            if (n_known := known.count()) == prev_n_known:
                break
        discovered = lookup_join(
            mentions.filter(~is_seed).drop("kind"),
            known,
            ["value"],
            lookup_rows=n_known,
        )
        detections = seeds.withColumn("seed", lit(True)).unionByName(
            discovered.withColumn("seed", lit(False))
        )
        spans = detections.select(
            "doc_id", "kind", "start", "end", "confidence", "seed", "text_hash"
        )
        return Extraction(spans.distinct(), patterns)

    def _mentions(self, docs: DataFrame) -> DataFrame:
        """Extract seeds, then candidates from the remaining text, each with its `before` and `after` context."""
        text = col("text")

        def with_candidates(seeds: Column) -> Column:
            mask_edits = spans_to_edits(
                seeds,
                lambda span: repeat(lit("\n"), (span.end - span.start).cast("int")),
            )
            return concat(
                seeds,
                let(apply_text_edits(text, mask_edits), _CANDIDATE_RECOGNIZER.spans),
            )

        def with_contexts(spans: Column) -> Column:
            def to_mention(span: Column, substring: SubstringFn) -> Column:
                before = substring(span.start - _CONTEXT_CHARS, span.start)
                return span.withField("before", before).withField(
                    "after", substring(span.end, span.end + _CONTEXT_CHARS)
                )

            mentions = with_fast_substring(
                text,
                lambda substring: transform(
                    spans, lambda span: to_mention(span, substring)
                ),
            )
            return when(size(spans) > 0, mentions)

        mentions = let(
            let(find_entity_spans(text, self.seeds), with_candidates), with_contexts
        )
        return select_keyed_texts(docs).select(*TEXT_KEY, inline(mentions))

    def _edges(self, mentions: DataFrame) -> DataFrame:
        """Return distinct (`pattern`, `value`) pairs for patterns that meet the support and lift thresholds."""
        cooccurrences = mentions.select("value", inline(_context_patterns())).distinct()
        n_adjacent = count_if(col("distance") == 0)
        n_far = count_if(col("distance") > 0)
        pattern_stats = cooccurrences.groupBy("pattern").agg(
            n_adjacent.alias("n_values"),
            (n_adjacent * _FAR_TOKEN_POSITIONS / (n_far + 1)).alias("lift"),
        )
        eligible_patterns = pattern_stats.filter(
            (col("n_values") >= self.least_support) & (col("lift") >= self.least_lift)
        )
        edges = lookup_join(
            cooccurrences.filter("distance = 0"),
            materialize(eligible_patterns),
            ["pattern"],
        )
        return edges.select("pattern", "value")

    def _trusted_patterns(self, known_edges: DataFrame) -> DataFrame:
        by_kind = known_edges.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("confidence"), count("*").alias("support")
        )
        n_known = F.sum("support").over(Window.partitionBy("pattern"))
        scored = by_kind.withColumn(
            "confidence", F.round(col("confidence") / (n_known + 1), 9)
        )
        is_trusted = (col("support") >= self.least_support) & (
            col("confidence") >= self.least_confidence
        )
        return scored.filter(is_trusted).drop("support")


def _context_patterns() -> Column:
    """The runs of one or two tokens near a mention, as a `pattern` like `call <number>`, with their `distance`."""
    value = col("value")
    placeholder = (
        when(value.contains("@"), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )

    def tokenize(context_col: str) -> Column:
        return extract_words(
            regexp_replace(lower(context_col), "[0-9]+", "0"), r"\p{L}+|\S"
        )

    def build_patterns(
        tokens: Column, ngram_size: int, format_fn: Callable[..., Column]
    ) -> Column:
        patterns = shingles(
            F.slice(tokens, 1, _FAR_TOKEN_POSITIONS + ngram_size), ngram_size, format_fn
        )
        return transform(
            patterns,
            lambda pattern, i: struct(pattern.alias("pattern"), i.alias("distance")),
        )

    contexts = (
        (
            reverse(tokenize("before")),
            lambda *words: concat_ws(" ", *reversed(words), placeholder),
        ),
        (tokenize("after"), lambda *words: concat_ws(" ", placeholder, *words)),
    )
    return concat(
        *(
            build_patterns(tokens, n, format_fn)
            for tokens, format_fn in contexts
            for n in (1, 2)
        )
    )


def _select_best_prediction(predictions: DataFrame) -> DataFrame:
    return (
        predictions.groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )
