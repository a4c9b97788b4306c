"""Restore words obfuscated by leetspeak, spacing or repetition, such as `1d10t`, `i d i o t` and `idiooot`.

Obfuscation is modeled as a noisy channel. Each character in a candidate span is expanded into its possible originals
to form a lattice. Viterbi decoding then selects the most likely path under the channel model and a character-level
language model trained on the corpus. A span is a candidate if it matches an obfuscation pattern or, like `stu pid`,
is much more likely under the language model with its whitespace removed.
"""

import functools
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rooftree.llm.batches import (
    reduce_runs,
    configure_arrow_batch_size,
    iter_text_slices,
)

# Maps each character to the letters it can replace: leetspeak, `*` for a masked vowel, and Cyrillic homoglyphs.
LEET_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"!": "il", "$": "s", "*": "aeiou", "+": "t", "@": "a", "|": "il"},
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c"},
}
SEPARATORS = "*-./_"

# Channel log probabilities for an altered character, a doubled letter (more often just normal spelling), and each
# character of a non-word string, such as a code, that is left verbatim.
_ALTERED, _DOUBLED, _VERBATIM = -1.0, -7.0, -5.0
# Log probability of whitespace in a word that isn't spaced out letter by letter. Low to avoid merging adjacent words.
_SPLIT_SCORE = -7.0
# Flag a gap if removing it alone gains more than this. Below the split penalty because a word may have several gaps.
_SUSPECT_GAIN = 5.0
# Log probability that a substitute character next to letters is literal, overriding the `_ALTERED` default.
# The language model treats all of these as word boundaries, so the channel must capture how rare each one is.
_LITERAL_SCORES = {"!": 0.0, "$": -7.0, "+": -3.0}
# Limit the span length and entry count of the decode cache to bound task memory.
_CACHED_CHARS, _CACHED_STRETCHES = 64, 100_000
# Flag a doubled letter if its doubling probability in the corpus is below this threshold.
_RARE_DOUBLE_THRESHOLD = 0.002

# The model predicts each symbol from the previous three in the same word. Symbol 0 is a word boundary, 1-26 are a-z,
# 27 is any digit, and the rest are buckets for the UTF-8 continuation bytes of other characters.
_ORDER, _SYMBOLS = 4, 32
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_TO_SYMBOL = bytes(
    (
        28 + byte % 4
        if byte >= 0x80
        else 27 if chr(byte).isdigit() else string.ascii_lowercase.find(chr(byte)) + 1
    )
    for byte in range(256)
)
_IS_WHITESPACE = bytes(chr(byte) in string.whitespace for byte in range(256))
_SPAN_MARKER = "\0"


def _encode_symbols(utf8: bytes) -> bytes:
    return utf8.translate(_BYTE_TO_SYMBOL, _LEAD_BYTES)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replacing span markers and whitespace that the regexes don't recognize with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[\x00\v\x{85}]|[^\PZ ]", " "
    )


def _build_obfuscation_pattern(rarely_doubled: str = "") -> str:
    """Build a regex for spaced-out characters and words with a substitution, inner separator or repeated letter."""
    letter = r"[a-z\x{DF}-\x{24F}]"
    leet_chars = "".join(LEET_SUBSTITUTIONS)
    trailing_chars = leet_chars.replace("!", "").replace("*", "")
    repeats = "|".join(
        char * (2 if char in rarely_doubled else 3) for char in string.ascii_lowercase
    )
    spaced = r"(?:^|\s)[[:punct:]]*\S(?:\s+\S){2,}[[:punct:]]*(?:\s|$)"
    return rf"{spaced}|\S*(?:[{leet_chars}]{letter}|{letter}[{trailing_chars}]|{letter}[-./_]+[a-z0-9]|{repeats})\S*"


@dataclass(frozen=True)
class Restorer:
    """Deobfuscates text using a language model, `log_probabilities[context, symbol]`, of fixed size for any corpus."""

    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 5.0) -> "Restorer":
        """Fit an interpolated character n-gram model on the words in `text` that don't look obfuscated."""
        configure_arrow_batch_size(docs.sparkSession)
        partial_counts = docs.select("text").mapInArrow(
            _count_ngrams, "gram int, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
        probs = 1 / _SYMBOLS
        for order in range(1, _ORDER + 1):
            order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            probs = (order_counts + smoothing * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + smoothing
            )
        return cls(np.log(probs).reshape(_NUM_CONTEXTS, _SYMBOLS).astype(np.float32))

    def restored(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text. Nulls become empty strings."""

        @arrow_udf("string")
        def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self.restore_batches(batches)

        return restore(text)

    def restore_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pattern = _build_obfuscation_pattern(self._rarely_doubled())
        cached_decode = functools.lru_cache(maxsize=_CACHED_STRETCHES)(self.decode)

        def decode(span: str, gap: float = _ALTERED) -> str:
            return (
                cached_decode(span, gap)
                if len(span) <= _CACHED_CHARS
                else self.decode(span, gap)
            )

        for texts in iter_text_slices(batches):
            marked = pc.replace_substring_regex(
                _normalize_texts(texts), pattern, rf"{_SPAN_MARKER}\0{_SPAN_MARKER}"
            )
            marked = self._mark_split_words(_replace_marked(marked, decode))
            yield _replace_marked(marked, functools.partial(decode, gap=_SPLIT_SCORE))

    def decode(self, span: str, gap: float = _ALTERED) -> str:
        """Return the most likely decoding of a lowercase span, or the span unchanged if no decoding is plausible.

        `gap` is the channel log probability of a whitespace run inside a word.
        """
        observed = span.strip()
        # Maps each model context to the best path reaching it: its score and a linked list of its outputs.
        paths = {0: (0.0, None)}
        for candidates in _build_lattice(observed, gap):
            next_paths = {}
            for context, (score, backpointer) in paths.items():
                for output, symbols, channel_score in candidates:
                    next_context, lm_score = self._advance(context, symbols)
                    if (
                        next_context not in next_paths
                        or score + channel_score + lm_score
                        > next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (
                            score + channel_score + lm_score,
                            (output, backpointer),
                        )
            paths = next_paths
        (score, backpointer), outputs = paths[0], []
        if score < _VERBATIM * (len(" ".join(observed.split())) + 1):
            return span
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return span.replace(observed, "".join(reversed(outputs)))

    def _mark_split_words(self, texts: pa.Array) -> pa.Array:
        """Score every gap and wrap each sequence of fragments linked by flagged gaps in span markers."""
        marker = _SPAN_MARKER.encode()
        # The marker delimits texts here, so spans are temporarily marked with 0xFF, which never occurs in UTF-8.
        utf8 = marker.join([b"", *texts.cast(pa.binary()).to_pylist(), b""])
        bounds = _find_word_bounds(
            np.frombuffer(utf8.translate(_BYTE_TO_SYMBOL), dtype=np.uint8)
        )
        is_space = np.logical_and.reduceat(
            np.frombuffer(utf8.translate(_IS_WHITESPACE), dtype=bool), bounds
        )[1:-1:2]
        flagged = np.flatnonzero(
            self._suspect_gaps(
                np.frombuffer(_encode_symbols(utf8), dtype=np.uint8), is_space
            )
        )
        first_words = np.setdiff1d(flagged, flagged + 1)
        last_words = np.setdiff1d(flagged + 1, flagged)
        marker_offsets = np.sort(
            np.append(bounds[2 * first_words], bounds[2 * last_words + 1])
        )
        marked = b"\xff".join(
            utf8[start:end] for start, end in pairwise([0, *marker_offsets, len(utf8)])
        )
        return pa.array(
            [text.replace(b"\xff", marker) for text in marked.split(marker)[1:-1]],
            texts.type,
        )

    def _suspect_gaps(self, symbols: np.ndarray, is_space: np.ndarray) -> np.ndarray:
        """Return a mask of the whitespace-only gaps between words whose removal greatly improves the model score."""
        bounds = _find_word_bounds(symbols)
        ngrams = _encode_ngrams(symbols)
        log_probs = self.log_probabilities.ravel()
        gaps = bounds[1:-1:2]
        starts = bounds[2::2]
        ends = bounds[3::2]
        merged_ngrams = ngrams[gaps - 1]
        gain = -log_probs[ngrams[gaps]]
        for offset in range(_ORDER - 1):
            indices = np.minimum(starts + offset, ends)
            merged_ngrams = merged_ngrams % _NUM_CONTEXTS * _SYMBOLS + symbols[indices]
            gain += (log_probs[merged_ngrams] - log_probs[ngrams[indices]]) * (
                starts + offset <= ends
            )
        is_flagged = is_space & (gain > _SUSPECT_GAIN)
        # Gaps on either side of a fragment shorter than the model's context must be evaluated together.
        is_run_start = np.ones(len(gaps), dtype=bool)
        is_run_start[1:] = (
            ~(is_space[:-1] & is_space[1:]) | (ends - starts >= _ORDER - 1)[:-1]
        )
        return reduce_runs(np.logical_or, is_flagged, is_run_start)

    def _advance(self, context: int, symbols: bytes) -> tuple[int, float]:
        score = 0.0
        for symbol in symbols:
            if context or symbol:
                score += self.log_probabilities.item(context, symbol)
            context = (context * _SYMBOLS + symbol) % _NUM_CONTEXTS if symbol else 0
        return context, score

    def _rarely_doubled(self) -> str:
        """Return the rarely doubled letters. Most contexts are unseen, so their median gives the bigram estimate."""
        by_last_symbol = self.log_probabilities.reshape(-1, _SYMBOLS, _SYMBOLS)
        doubling_probs = np.exp(
            np.median(by_last_symbol.diagonal(axis1=1, axis2=2), axis=0)
        )
        return "".join(
            letter
            for letter, prob in zip(string.ascii_lowercase, doubling_probs[1:])
            if prob < _RARE_DOUBLE_THRESHOLD
        )


def _build_lattice(
    observed: str, gap: float
) -> Iterator[list[tuple[str, bytes, float]]]:
    """Yield (output, symbols, channel score) candidates per character or whitespace run, then a final word boundary."""
    for match in re.finditer(r"\s+|\S", observed):
        position, char = match.start(), match[0]
        if char.isspace():
            yield [(char, _encode_symbols(b" "), 0.0), ("", b"", gap)]
            continue
        literal_score = (
            _LITERAL_SCORES.get(char, _ALTERED) if char in LEET_SUBSTITUTIONS else 0.0
        )
        candidates = [(char, _encode_symbols(char.encode()), literal_score)]
        candidates += [
            (letter, _encode_symbols(letter.encode()), _ALTERED)
            for letter in LEET_SUBSTITUTIONS.get(char, "")
        ]
        if char in SEPARATORS:
            candidates.append(("", b"", _ALTERED))
        elif char == observed[position - 1 : position]:
            is_elongated = 3 * char in observed[max(position - 2, 0) : position + 2]
            candidates.append(("", b"", _ALTERED if is_elongated else _DOUBLED))
        yield candidates
    yield [("", _encode_symbols(b" "), 0.0)]


def _replace_marked(texts: pa.Array, replace: Callable[[str], str]) -> pa.Array:
    """Split on span markers and apply `replace` to the odd-indexed (marked) parts. Only those become Python strings."""
    parts = pc.split_pattern(texts, _SPAN_MARKER)
    parent_offsets = parts.offsets.to_numpy()[parts.value_parent_indices().to_numpy()]
    is_match = pa.array((np.arange(len(parts.values)) - parent_offsets) % 2 == 1)
    replacements = pa.array(
        map(replace, parts.values.filter(is_match).to_pylist()), texts.type
    )
    replaced = pa.ListArray.from_arrays(
        parts.offsets, pc.replace_with_mask(parts.values, is_match, replacements)
    )
    return pc.binary_join(replaced, pa.scalar("", texts.type))


def _find_word_bounds(symbols: np.ndarray) -> np.ndarray:
    """Return alternating word start and end offsets. `symbols` must begin and end with a word boundary."""
    return np.flatnonzero(np.diff(symbols != 0)) + 1


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context as an index into the flattened model."""
    ngrams = symbols.astype(np.int32)
    same_word = np.ones(len(symbols), dtype=bool)
    for lag in range(1, _ORDER):
        same_word[lag:] &= symbols[:-lag] != 0
        ngrams[lag:] += (symbols[:-lag] * same_word[lag:]).astype(
            np.int32
        ) * _SYMBOLS**lag
    return ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, dtype=np.int64)
    pattern = _build_obfuscation_pattern()
    for texts in iter_text_slices(batch["text"] for batch in batches):
        clean_texts = pc.replace_substring_regex(
            _normalize_texts(texts), pattern, " "
        ).cast(pa.binary())
        symbols = np.frombuffer(
            _encode_symbols(b" ".join([*clean_texts.to_pylist(), b""])), dtype=np.uint8
        )
        counts += np.bincount(_encode_ngrams(symbols), minlength=len(counts))
    seen_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {"gram": seen_ngrams.astype(np.int32), "n": counts[seen_ngrams]}
    )
