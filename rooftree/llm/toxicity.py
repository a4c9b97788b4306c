"""Toxicity scoring on deobfuscated text.

The score is a logistic function of the word weights in the text's maximum-weight sliding window. A window starts at
every word, so the whole text is covered, but low-weight words that are far apart don't accumulate. Weights are
non-negative, so benign text cannot mask toxic text. Each word also gets its stem's weight, to cover unseen forms.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sqrt,
    transform,
    xxhash64,
)

from rooftree.llm.batches import reduce_runs, mark_run_starts
from rooftree.llm.deobfuscation import Restorer
from rooftree.llm.frames import sample_by_hash, select_texts_with_id
from rooftree.runtime.scratch import materialize

_STEM_LETTERS, _STEM_MARK = 5, "-"
# Cap each word's count per window, so that a repeated line can't turn a low-weight word into a high score.
_MAX_TERM_COUNT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. `weights` is the learned lexicon (stems end in a hyphen); unmatched text scores by `bias`."""

    restorer: Restorer
    weights: Mapping[str, float]
    bias: float
    window: int

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 that depends only on the text. Null and empty texts get the minimum score."""

        @arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = pa.array(self.weights.keys(), pa.string())
            weights = np.array([*self.weights.values(), 0.0])
            for texts in self.restorer.restore_batches(batches):
                text_ids, word_ids, vocab = _tokenize(texts)
                lexicon_ids = (
                    pc.index_in(form, lexicon).fill_null(-1).to_numpy()
                    for form in (vocab, _stems(vocab))
                )
                word_weights = sum(weights[ids] for ids in lexicon_ids)
                positions = np.flatnonzero(word_weights[word_ids] > 0)
                windows = _Windows(
                    text_ids[positions], positions, word_ids[positions], self.window
                )
                hit_weights = word_weights[word_ids[positions]]
                in_window = windows.heaviest(hit_weights)
                yield pa.array(
                    _sigmoid(
                        self.bias
                        + np.bincount(
                            windows.text_of, in_window * hit_weights, len(texts)
                        )
                    )
                )

        return score_batches(text)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score below the threshold, unchanged. Each row is scored independently."""
        return docs.filter(self.score("text") < threshold)


@dataclass(frozen=True)
class ToxicityLearner:
    """Trains a `ToxicityModel` on at most `max_examples` labelled documents, sampled by a hash of their ids.

    Up to `max_features` words and stems associated with the toxic class (z-score of at least `least_leaning`) are
    weighted by logistic regression. The `l1` penalty drops uninformative features, and `l2` spreads weight over the
    rest. `label_noise` is the assumed rate of false toxic labels, which keeps them from inflating benign words.
    Both training and scoring use each text's maximum-weight window of `window` words.
    """

    max_examples: int = 20_000
    max_features: int = 2_000
    least_leaning: float = 2.5
    l1: float = 0.1
    l2: float = 0.3
    label_noise: float = 0.01
    steps: int = 400
    window: int = 100

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on `labels` (`doc_id`, `toxic`). The language model is fitted on all of `docs`, without labels.

        Null labels are ignored. Identical texts are deduplicated into one example, which is toxic if any copy is.
        Unless both classes are present, the model flags nothing as toxic.
        """
        restorer = Restorer.fit(docs)
        examples = materialize(self._examples(docs, labels, restorer))
        toxic_by_id = dict(sorted(examples.select("example", "toxic").collect()))
        is_toxic = np.array(list(toxic_by_id.values()), dtype=bool)
        if is_toxic.all() or not is_toxic.any():
            return ToxicityModel(
                restorer, {}, -float(np.log(len(is_toxic) + 2)), self.window
            )

        selected_features = broadcast(self._leaning_features(examples))
        words = examples.select("example", posexplode("words").alias("place", "word"))
        matched = words.withColumn(
            "feature", explode(array("word", _stem(col("word"))))
        ).join(selected_features, "feature")
        hits = matched.select(
            "example", "place", "feature", xxhash64("word", "feature").alias("term")
        ).toArrow()
        hits = hits.sort_by(
            [(name, "ascending") for name in ("example", "place", "feature")]
        )
        features = hits["feature"].combine_chunks().dictionary_encode()
        text_ids = np.searchsorted(list(toxic_by_id), hits["example"].to_numpy())
        windows = _Windows(
            text_ids, hits["place"].to_numpy(), hits["term"].to_numpy(), self.window
        )
        *weights, bias = self._regress(
            windows, features.indices.to_numpy(), is_toxic
        ).tolist()
        lexicon = {
            feature: weight
            for feature, weight in zip(features.dictionary.to_pylist(), weights)
            if weight > 0
        }
        return ToxicityModel(restorer, lexicon, bias, self.window)

    def _examples(
        self, docs: DataFrame, labels: DataFrame, restorer: Restorer
    ) -> DataFrame:
        @arrow_udf("array<string>")
        def restore_and_tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in restorer.restore_batches(batches):
                text_ids, word_ids, vocab = _tokenize(texts)
                yield pa.ListArray.from_arrays(
                    np.searchsorted(text_ids, np.arange(len(texts) + 1)),
                    vocab.take(word_ids),
                )

        texts = select_texts_with_id(docs)
        doc_labels = (
            labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
        )
        sample = sample_by_hash(
            doc_labels.join(texts, "doc_id", "left_semi"), self.max_examples
        )
        deduplicated = (
            texts.join(broadcast(sample), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        return deduplicated.select(
            xxhash64("text").alias("example"),
            "toxic",
            restore_and_tokenize("text").alias("words"),
        )

    def _leaning_features(self, examples: DataFrame) -> DataFrame:
        """Select features by z-score. The base rate counts features rather than documents, as long texts have more."""
        words = array_distinct("words")
        examples = examples.select(
            "toxic", concat(words, transform(words, _stem)).alias("features")
        )
        class_totals = dict(
            examples.groupBy("toxic").agg(F.sum(size("features")) + 1).collect()
        )
        base_rate = class_totals[True] / sum(class_totals.values())
        exploded = examples.select(
            "toxic", explode(array_distinct("features")).alias("feature")
        )
        counts = exploded.groupBy("feature").agg(
            count_if("toxic").alias("toxic"), count("*").alias("all")
        )
        z_score = (col("toxic") - base_rate * col("all")) / sqrt(
            (col("all") + 2) * base_rate * (1 - base_rate)
        )
        candidates = counts.filter(
            (col("toxic") >= 2) & (z_score >= self.least_leaning)
        )
        return (
            candidates.orderBy(z_score.desc(), "feature")
            .limit(self.max_features)
            .select("feature")
        )

    def _regress(
        self, windows: "_Windows", feature_ids: np.ndarray, is_toxic: np.ndarray
    ) -> np.ndarray:
        """Fit by projected gradient descent with AdaGrad, and return the feature weights followed by the bias.

        `feature_ids` holds each hit's feature. Every step reselects the maximum-weight windows using current weights.
        """
        n_features = feature_ids.max(initial=-1) + 1
        weights = np.zeros(n_features + 1)
        squared_grad_sum = np.full(n_features + 1, 1e-9)
        for _ in range(self.steps):
            in_window = windows.heaviest(weights[feature_ids])
            text_ids = windows.text_of[in_window]
            active_features = feature_ids[in_window]
            scores = _sigmoid(
                weights[-1]
                + np.bincount(text_ids, weights[active_features], len(is_toxic))
            )
            errors = scores - is_toxic * scores / (
                scores + self.label_noise * (1 - scores)
            )
            feature_gradient = (
                np.bincount(active_features, errors[text_ids], n_features) + self.l1
            )
            gradient = np.append(feature_gradient, errors.sum()) + self.l2 * weights
            squared_grad_sum += gradient**2
            weights -= gradient / np.sqrt(squared_grad_sum)
            weights[:-1] = np.maximum(weights[:-1], 0)
        return weights


class _Windows:
    """Sliding windows of `width` words that start at a lexicon hit. One of these always has the maximum weight.

    Hits must be sorted by text and position. Hits with the same term are occurrences of the same word.
    """

    def __init__(
        self, text_ids: np.ndarray, positions: np.ndarray, terms: np.ndarray, width: int
    ):
        self.text_of = text_ids
        self._text_starts = mark_run_starts(text_ids)
        keys = text_ids.astype(np.int64) << 32 | positions
        # Hit i counts in the windows that start at hits `_first[i]` through i, inclusive.
        self._first = np.searchsorted(keys, keys - width, "right")
        by_term = np.argsort(terms, kind="stable")
        earlier = by_term[:-_MAX_TERM_COUNT]
        later = by_term[_MAX_TERM_COUNT:]
        same_term = terms[earlier] == terms[later]
        np.maximum.at(self._first, later[same_term], earlier[same_term] + 1)

    def heaviest(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the hits counted in each text's maximum-weight window, breaking ties by most hits."""
        # Quantize to whole numbers so the cumulative sums are exact and the result doesn't depend on preceding texts.
        quantized = np.floor(weights * 2**24) + 1
        hit_ids = np.arange(len(weights))
        sums = (
            np.cumsum(np.bincount(self._first, quantized, len(hit_ids)) - quantized)
            + quantized
        )
        is_best = sums == reduce_runs(np.maximum, sums, self._text_starts)
        start = reduce_runs(
            np.minimum, np.where(is_best, hit_ids, len(hit_ids)), self._text_starts
        )
        return (self._first <= start) & (start <= hit_ids)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words. Return each word's text index, each word's vocabulary index, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " ")
    )
    encoded = word_lists.values.dictionary_encode()
    return (
        word_lists.value_parent_indices().to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _stems(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), _STEM_MARK, ""
    )


def _stem(word: Column) -> Column:
    return concat(word.substr(1, _STEM_LETTERS), lit(_STEM_MARK))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
