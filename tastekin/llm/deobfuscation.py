"""Deobfuscate leetspeak, inserted spaces and repeated letters with a noisy channel model.

The input is split into character runs, each with a few candidate replacements and edit penalties:
``1`` may be ``i`` or ``l``, a dot may be a word boundary or noise, ``ooo`` may be ``o``. Viterbi
decoding finds the lattice path that minimises the penalties plus the character language model cost.

Digits and spaces are usually literal, so they are only reinterpreted if the result is a known
word, meaning one whose character n-grams all occur in the model.
"""

import math
from collections.abc import Iterator
from copy import copy
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, log2

from tastekin.llm.documents import text_column
from tastekin.llm.words import (
    TokenisedTexts,
    as_lists,
    as_strings,
    map_blocks,
    segment_ids,
    segment_positions,
    split_words,
    make_text_udf,
)
from tastekin.sources.scratch import materialize

# Candidate letters for each leetspeak symbol.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# N-gram order of the language model, including the predicted character.
ORDER = 5

# Edit penalties, as negative log probabilities.
_LEET = 2
_IGNORED_SIGN = 3
_IGNORED_DIGIT = 8
_IGNORED_BLANK = 0.5
_DOUBLED = 4
_STRETCHED = 1
# An all-leetspeak word is penalised once. Symbols that aren't part of a number suggest leetspeak.
_WHOLLY_LEET, _STRAY_SIGN = 4, 7
_BEAM_WIDTH = 15
# Fragments that cost this much more than a word seen only once are treated as separate words.
_RARE_WORD_MARGIN = 10
_SMOOTHING = 5
_UNSEEN_CHARACTER = 1e-3
_MIN_SPACED_LETTERS = 3
# Cap the word length, since repeats like "ha ha ha" can chain known n-grams indefinitely.
_MIN_WORD_LETTERS, _MAX_WORD_LETTERS = 3, 100
_MAX_CACHE_SIZE = 300_000
_LEVELS_PER_DOUBLING = 16
# Decoding batch size. Smaller batches are faster token by token; larger ones only use more memory.
_MIN_BATCH, _MAX_BATCH = 128, 2**14
# Shape of the lookup table for frequent contexts and characters, and tokens per lookup chunk.
_TABLE_ROWS = 2**15
_TABLE_COLUMNS = 64
_READ_AT_ONCE = 2**15

_EDGE_PUNCTUATION = ".,;:?\"')[]{}<>#%&=/\\^_`~-"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_RUN = regex.compile(r"(?s)((?:([\pL\pM])(?!\2))+)|(.)\3*")
_AMBIGUOUS_CHARACTERS = regex.compile(r"(.)\1|[^\pL\pM]")
_LETTER = regex.compile(r"[\pL\pM]")
_NUMBER = regex.compile(r"\pN+")
_AMOUNT = regex.compile(r"[$€(+]*\pN+[$€+]?(?![$@])|!+$")
_REPEATED_CHARACTER = regex.compile(r"(?s)(.)\1*")

# A token's decoded words, its best path cost, and a lower bound on the best path cost of any
# single word that has the token as a prefix.
_Decoded = tuple[str, float, float]


def _count_longest_ngrams(block: pa.RecordBatch) -> Iterator[dict]:
    """Count the longest n-gram starting at each position of each space-padded word."""
    words = split_words(pc.utf8_lower(block["text"]), _NOT_ALPHANUMERIC)
    if not len(words.codes):
        return
    padded = _Characters(pc.binary_join_element_wise(" ", words.vocabulary, " ", ""))
    columns = [padded.points]
    keys = padded.points.astype(np.int64)
    for _ in range(1, ORDER):
        columns.append(np.roll(columns[-1], -1) * padded.has_next)
        keys = (
            keys if keys.max() < 2**42 else pd.factorize(keys)[0]
        ) << 21 | columns[-1]
    ngram_ids, unique_keys = pd.factorize(keys)
    positions = np.empty(len(unique_keys), np.int64)
    positions[ngram_ids] = np.arange(len(ngram_ids))
    ngrams = (
        np.stack([column[positions] for column in columns], axis=1)
        .view(f"U{ORDER}")
        .ravel()
    )
    counts = np.bincount(ngram_ids, np.repeat(np.bincount(words.codes), padded.lengths))
    yield {"run": pa.array(ngrams, pa.string()), "times": counts.astype(np.int64)}


def fit_character_model(
    documents: DataFrame, max_grams: int | None = None
) -> dict[str, int]:
    """Count the character n-grams in the documents' words, with no minimum frequency by default.

    Every worker holds the result in memory. If rare words aren't needed, set ``max_grams`` to keep
    at most that many of the most frequent n-grams. The count threshold comes from a small
    histogram, so no task has to sort all n-grams.
    """
    texts = documents.select(text_column().alias("text"))
    total = F.sum("times").alias("times")
    longest = (
        map_blocks(texts, _count_longest_ngrams, "run string, times bigint")
        .groupBy("run")
        .agg(total)
    )
    prefixes = longest.selectExpr("*", "explode(sequence(1, length(run))) AS n")
    ngrams = materialize(
        prefixes.groupBy(expr("left(run, n) AS gram")).agg(total), "runs"
    )
    if max_grams is not None:
        bucket = floor(_LEVELS_PER_DOUBLING * log2("times"))
        n_kept = 0
        for bucket_id, bucket_size in sorted(
            ngrams.groupBy(bucket).count().collect(), reverse=True
        ):
            if (n_kept := n_kept + bucket_size) > max_grams:
                ngrams = ngrams.where(bucket > bucket_id)
                break
    counts = ngrams.select("gram", "times").toArrow()
    return dict(zip(counts["gram"].to_pylist(), counts["times"].to_pylist()))


@lru_cache(maxsize=4096)
def readings(sign: str, times: int) -> list[tuple[str, float]]:
    """Return ``(replacement, penalty)`` candidates for a character repeated ``times`` times."""
    repeat_penalty = 0 if times == 1 else _DOUBLED if times == 2 else _STRETCHED
    if _LETTER.match(sign):
        return [(sign * times, 0), (sign, repeat_penalty)] + [
            (sign * 2, _STRETCHED)
        ] * (times > 2)
    if sign.isnumeric():
        options = [(sign * times, 0), ("", _IGNORED_DIGIT)]
    else:
        options = [(" ", 0), ("", _IGNORED_BLANK if sign == " " else _IGNORED_SIGN)]
    for letter in LEETSPEAK.get(sign, ""):
        options += [(letter, _LEET + repeat_penalty)] + [(letter * 2, 2 * _LEET)] * (
            times > 1
        )
    return options


class _Characters:
    """A batch of tokens stored as a flat array of code points."""

    def __init__(self, tokens: pa.Array):
        self._whole = pc.binary_join(as_lists(tokens, np.array([len(tokens)])), "")[
            0
        ].as_py()
        self.points = np.frombuffer(self._whole.encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(tokens).to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.has_next = np.ones(len(self.points), bool)
        self.has_next[(self.starts + self.lengths - 1)[self.lengths > 0]] = False
        self.is_too_long = self.lengths > _MAX_WORD_LETTERS
        self.n_read = np.minimum(self.lengths, _MAX_WORD_LETTERS).astype(np.int8)

    def stop_after(self, n: int, token_ids: np.ndarray) -> None:
        """Limit reads of the given tokens, which must be long enough, to ``n`` characters."""
        self.n_read[token_ids] = n

    def part(self, start: int, stop: int = _MAX_WORD_LETTERS) -> "_Characters":
        """Return a view that reads only the ``[start:stop]`` slice of each token."""
        view = copy(self)
        view.starts, view.n_read = (
            self.starts + start,
            self.n_read.clip(start, stop) - start,
        )
        return view

    def cut_at(self, starts: np.ndarray) -> pa.Array:
        """Split the concatenated text into substrings starting at the given character offsets."""
        data = np.frombuffer(self._whole.encode(), np.uint8)
        offsets = np.append(np.flatnonzero(data >> 6 != 2)[starts], len(data)).astype(
            np.int32
        )
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def repeated(self) -> np.ndarray:
        """Return a mask of characters that repeat the previous character in their token."""
        return (self.points == np.roll(self.points, 1)) & np.roll(self.has_next, 1)

    def in_doubt(self) -> np.ndarray:
        """Return the indices of tokens containing a repeated or non-letter character."""
        is_symbol = np.bincount(self.points) > 0
        is_symbol[
            [point for point in np.flatnonzero(is_symbol) if _LETTER.match(chr(point))]
        ] = False
        ambiguous = np.flatnonzero(self.repeated() | is_symbol[self.points])
        return pd.unique(self.starts.searchsorted(ambiguous, side="right") - 1)


def _index_frequent_keys(
    keys: np.ndarray, times: np.ndarray, n_keys: int, limit: int
) -> np.ndarray:
    """Map the most frequent keys to indices in ``[1, limit)`` and all other keys to 0."""
    frequent_keys = np.argsort(-np.bincount(keys, times))[: limit - 1]
    indices = np.zeros(n_keys, np.int32)
    indices[frequent_keys] = np.arange(len(frequent_keys)) + 1
    return indices


class _NgramAutomaton:
    """The n-gram model as an automaton. A state is a context, or -1 after an unseen n-gram."""

    def __init__(self, counts: dict[str, int], n_characters: int):
        ngrams, freqs = pa.array(list(counts), pa.string()), np.fromiter(
            counts.values(), float
        )
        # Store frequent n-grams together for CPU cache locality.
        order = np.argsort(-freqs)
        ngrams, freqs = ngrams.take(order), freqs[order]
        context, suffix, self._after = (
            pc.index_in(pc.utf8_slice_codeunits(ngrams, *bounds), ngrams)
            .fill_null(-1)
            .to_numpy()
            for bounds in ((0, -1), (1, ORDER), (1 - ORDER, ORDER))
        )
        self.dearest = math.log1p(n_characters) + _RARE_WORD_MARGIN
        self.start = pc.index(ngrams, " ").as_py()
        context_freqs = np.append(freqs, n_characters)[context] / np.where(
            context == self.start, 2, 1
        )
        probs = np.zeros(len(freqs))
        for _ in range(ORDER):
            probs = np.append(probs, _UNSEEN_CHARACTER)[suffix]
            probs = (freqs + _SMOOTHING * probs) / (context_freqs + _SMOOTHING)
        self._costs = np.append(-np.log(probs), np.inf)
        self._after = np.append(self._after, -1)
        self._shorter = np.append(suffix, -1)
        totals = np.append(
            freqs / np.where(np.arange(len(freqs)) == self.start, 2, 1), n_characters
        )
        self._backoffs = np.log1p(totals / _SMOOTHING)
        self._backoffs[-1] -= math.log(_UNSEEN_CHARACTER)

        last_char = np.fromiter((ord(ngram[-1]) for ngram in counts), np.int64)[order]
        transition_keys = np.append(context.astype(np.int64) << 21 | last_char, 2**62)
        self._grams = np.argsort(transition_keys)
        self._steps = np.sort(transition_keys)
        self._rows = _TABLE_COLUMNS * _index_frequent_keys(
            context % len(totals), freqs, len(totals), _TABLE_ROWS
        )
        self._columns = _index_frequent_keys(last_char, freqs, 2**21, _TABLE_COLUMNS)
        self._table = np.full(_TABLE_ROWS * _TABLE_COLUMNS, -1, np.int32)
        self._table[self._rows[context] + self._columns[last_char]] = np.arange(
            len(freqs)
        )
        self._table[:_TABLE_COLUMNS] = self._table[::_TABLE_COLUMNS] = -2
        end_ngrams = self._find(np.arange(len(freqs)), np.full(len(freqs), ord(" ")))
        self.end_costs = np.append(self._costs[end_ngrams], np.inf)

    def _find(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Look up the n-gram id for each state and next character, or -1 if it is unseen."""
        ngram_ids = self._table.take(
            self._rows.take(states) + self._columns.take(characters)
        )
        if len(misses := np.flatnonzero(ngram_ids == -2)):
            transition_keys = states[misses].astype(np.int64) << 21 | characters[misses]
            idx = self._steps.searchsorted(transition_keys)
            ngram_ids[misses] = np.where(
                self._steps[idx] == transition_keys, self._grams[idx], -1
            )
        return ngram_ids.astype(np.int64)

    def _step(
        self, states: np.ndarray, characters: np.ndarray, known: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        ngram_ids = self._find(states, characters)
        next_states = self._after.take(ngram_ids)
        costs = self._costs.take(ngram_ids)
        if not known and len(idx := np.flatnonzero(ngram_ids < 0)):
            costs[idx] = self._backoffs[states[idx]]
            idx = idx[states[idx] >= 0]
            next_states[idx], suffix_costs = self._step(
                self._shorter[states[idx]], characters[idx], known
            )
            costs[idx] += suffix_costs
        return next_states, costs

    def read(
        self,
        states: np.ndarray,
        tokens: _Characters,
        token_ids: np.ndarray | slice = slice(None),
        known: bool = True,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token and return the new states and their costs.

        If ``known`` is false, states back off to the longest context suffix found in the model.
        """
        starts = tokens.starts[token_ids]
        lengths = tokens.n_read[token_ids]
        states, costs = np.where(tokens.is_too_long[token_ids], -1, states), np.zeros(
            len(states)
        )
        pending = np.flatnonzero((lengths > 0) & (states >= (0 if known else -1)))
        # Sort longest first, so the unfinished tokens always form a prefix of the array.
        pending = pending.take(np.argsort(-lengths.take(pending), kind="stable"))
        for chunk in np.array_split(pending, len(pending) // _READ_AT_ONCE + 1):
            state = states.take(chunk)
            cost = np.zeros(len(chunk))
            offsets = starts.take(chunk)
            for pos, n in enumerate(
                len(chunk) - np.bincount(lengths.take(chunk)).cumsum()[:-1]
            ):
                characters = tokens.points[pos:].take(offsets[:n])
                state[:n], step_cost = self._step(state[:n], characters, known)
                cost[:n] += step_cost
            states[chunk], costs[chunk] = np.where(cost < np.inf, state, -1), cost
        return states, costs


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's lowest finite cost, taking the first on ties."""
    finite = np.flatnonzero(costs < np.inf)
    groups, unique_keys = pd.factorize(keys[finite])
    if len(unique_keys) == len(finite):
        return finite
    min_costs = np.full(len(unique_keys), np.inf)
    argmin = np.full(len(unique_keys), len(keys))
    np.minimum.at(min_costs, groups, costs[finite])
    np.minimum.at(
        argmin, groups, np.where(costs[finite] == min_costs[groups], finite, len(keys))
    )
    return argmin


class _Lattices:
    """Character runs and candidate replacements for Viterbi decoding of a batch of tokens."""

    def __init__(self, tokens: list[str], known: bool):
        chars = _Characters(pa.array(tokens, pa.string()))
        starts = np.flatnonzero(~chars.repeated())
        run_lengths = np.diff(starts, append=len(chars.points))
        run_codes, unique_runs = pd.factorize(run_lengths << 21 | chars.points[starts])
        run_options, is_plain = [[(" ", 0)]], []
        for run_length, point in (divmod(key, 2**21) for key in unique_runs.tolist()):
            options = readings(chr(point), run_length)
            if known and chr(point).isnumeric():
                options = [option for option in options if option[0].isalpha()]
            run_options.append(options)
            is_plain.append(run_length == 1 and bool(_LETTER.match(chr(point))))
        # Merge consecutive unrepeated letters into one run whose only candidate is its own text.
        token_ids = segment_ids(chars.lengths)[starts]
        is_plain = np.array(is_plain, bool)[run_codes]
        is_start = ~(
            is_plain & np.roll(is_plain, 1) & (starts > chars.starts[token_ids])
        )
        starts = starts[is_start]
        run_codes = run_codes[is_start] + 1
        is_plain = is_plain[is_start]
        texts, penalties = zip(
            *(option for options in run_options for option in options)
        )
        self._texts = pa.concat_arrays(
            [pa.array(texts, pa.string()), chars.cut_at(starts)]
        )
        self._known = known
        self._liberties = np.append(penalties, np.zeros(len(starts)))
        sizes = np.array([*map(len, run_options)])
        literal_ids = len(texts) + np.arange(len(starts))
        first_option = np.where(
            is_plain, literal_ids, (sizes.cumsum() - sizes)[run_codes]
        )
        # Terminate each token with a sentinel run that decodes to a space.
        n_runs = np.bincount(token_ids[is_start], minlength=len(tokens))
        self._n_options = np.insert(
            np.where(is_plain, 1, sizes[run_codes]), n_runs.cumsum(), 1
        )
        self._first_option = np.insert(first_option, n_runs.cumsum(), 0)
        self._n_runs, self._is_end = n_runs + 1, self._first_option == 0
        self._is_plain = np.insert(is_plain, n_runs.cumsum(), True)

    def decode(self, automaton: _NgramAutomaton) -> Iterator[_Decoded]:
        """Find each token's best path. This is the vectorised form of :meth:`Decoder._decode`.

        Once every surviving path has started a second word, no suffix can yield a single word.
        """
        ends = np.flatnonzero(self._is_end)
        texts = _Characters(self._texts)
        is_space = np.array(pc.equal(self._texts, " "))
        min_costs, totals = np.full((2, len(self._is_end)), np.inf)
        run = ends + 1 - self._n_runs
        node = np.arange(len(ends))
        backpointers = []
        state = np.full(len(ends), automaton.start)
        cost = np.zeros(len(ends))
        n_words = np.zeros(len(ends), np.int64)
        may_be_one_word = np.zeros(len(self._is_end), bool)
        while len(run):
            np.minimum.at(min_costs, run, cost)
            may_be_one_word[run[n_words <= 1]] = True
            n_options = self._n_options[run] * (cost <= min_costs[run] + _BEAM_WIDTH)
            path = segment_ids(n_options)
            run, option = run[path], self._first_option[run][path] + segment_positions(
                n_options
            )
            next_state, step_cost = automaton.read(
                state[path], texts, option, self._known
            )
            at_boundary = state[path] == automaton.start
            step_cost[is_space[option] & at_boundary] = 0
            state = np.where(is_space[option], automaton.start, next_state)
            n_words = n_words[path] + (at_boundary & (state != automaton.start))
            cost = step_cost + (cost[path] + self._liberties[option])
            best = _argmin_by_key((run << 32) + state, cost)
            run = run[best]
            state = state[best]
            cost = cost[best]
            backpointers.append((run, option[best], node[path[best]]))
            totals[run], node = cost, np.flatnonzero(~self._is_end[run])
            run = run[node] + 1
            state = state[node]
            cost = cost[node]
            n_words = n_words[best[node]]
        # A suffix may extend an ambiguous final run and so change its candidates.
        min_costs[
            ends[~may_be_one_word[np.where(self._is_plain[ends - 1], ends, ends - 1)]]
        ] = np.inf
        best_options = np.zeros(len(self._is_end), np.int64)
        for run, option, parent in reversed(backpointers):
            node = np.append(node, np.flatnonzero(self._is_end[run]))
            best_options[run[node]] = option[node]
            node = parent[node]
        decoded = as_strings(
            pc.binary_join(as_lists(self._texts.take(best_options), self._n_runs), "")
        )
        words = map(" ".join, map(str.split, decoded))
        return zip(words, totals[ends].tolist(), min_costs[ends].tolist())


class Decoder:
    """Decodes lower-case tokens into their most likely words using character n-gram counts."""

    def __init__(self, counts: dict[str, int]):
        self._counts = counts
        self._n_characters = sum(
            count for ngram, count in counts.items() if len(ngram) == 1
        )
        self._costs: dict[str, float] = {}
        self._word_costs: dict[str, float] = {}
        self._restored: dict[str, str] = {}

    def restore(self, token: str) -> str:
        """Decode a token into space-separated words, or just its numbers if it spells no word."""
        if token not in self._restored:
            if not _AMBIGUOUS_CHARACTERS.search(token):
                return token
            self._make_room()
            if _LETTER.search(token):
                words = self._finish(self._paths(token))[0]
            else:
                words = self._without_letters(token)
            self._restored[token] = " ".join(words)
        return self._restored[token]

    def restore_all(self, tokens: list[str]) -> list[str]:
        """Apply :meth:`restore` to many tokens, decoding cache misses in batches."""
        self._make_room()
        restored = [*map(self._restored.get, tokens)]
        cache_misses = [
            (i, tokens[i]) for i, words in enumerate(restored) if words is None
        ]
        to_decode = [
            token
            for _, token in cache_misses
            if token.isalpha() or _LETTER.search(token)
        ]
        batch_results = {}
        if len(to_decode) >= _MIN_BATCH:
            decoded = self._decode_all(to_decode, known=False)
            batch_results = {
                token: words for token, (words, _, _) in zip(to_decode, decoded)
            }
        for i, token in cache_misses:
            restored[i] = batch_results.get(token) or self.restore(token)
        self._restored |= batch_results
        return restored

    def rejoin_all(self, spans: list[tuple[str, ...]]) -> list[str | None]:
        """Merge each span of tokens into a known word if that is more likely than one of them.

        Otherwise the result is empty, or None if no further fragment could complete a word.
        """
        joined, results = [*map("".join, spans)], []
        candidates = [
            text for text in dict.fromkeys(joined) if len(text) <= _MAX_WORD_LETTERS
        ]
        decoded = dict(zip(candidates, self._decode_all(candidates, known=True)))
        max_cost = self.known_runs.dearest + _BEAM_WIDTH
        too_long = ("", math.inf, math.inf)
        for parts, text in zip(spans, joined):
            word, cost, lower_bound = decoded.get(text, too_long)
            if lower_bound >= max_cost:
                results.append(None)
            elif " " in word or len(word) < _MIN_WORD_LETTERS:
                results.append("")
            else:
                restored_parts = (
                    self.restore(part) for part in parts if _LETTER.search(part)
                )
                part_costs = (
                    self._cost(part) for part in restored_parts if part != word
                )
                results.append(
                    word if cost + _IGNORED_BLANK < max(part_costs, default=0) else ""
                )
        return results

    def _decode(self, token: str, known: bool) -> _Decoded:
        paths = self._paths(token, known)
        words, total = self._finish(paths, known)
        return (
            " ".join(words),
            total,
            min((cost for cost, _ in paths.values()), default=math.inf),
        )

    def _decode_all(self, tokens: list[str], known: bool) -> Iterator[_Decoded]:
        """Decode in batches, except for very long tokens, as each run adds a step to the batch."""
        for batch in batched(tokens, _MAX_BATCH):
            batchable, decoded = [
                token for token in batch if len(token) <= _MAX_WORD_LETTERS
            ], {}
            if len(batchable) >= _MIN_BATCH and self.known_runs.start >= 0:
                decoded = dict(
                    zip(batchable, _Lattices(batchable, known).decode(self.known_runs))
                )
            yield from (
                decoded.get(token) or self._decode(token, known) for token in batch
            )

    @cached_property
    def known_runs(self) -> _NgramAutomaton:
        """The n-gram model as an automaton, for scoring tokens in batches."""
        return _NgramAutomaton(self._counts, self._n_characters)

    def _make_room(self) -> None:
        for cache in (self._costs, self._word_costs, self._restored):
            if len(cache) > _MAX_CACHE_SIZE:
                cache.clear()

    def _without_letters(self, token: str) -> list[str]:
        """Decode a token with no letters into known words, or its numbers if more likely."""
        numbers = _NUMBER.findall(token)
        symbols = (
            token[1:]
            if token[0] == "(" and token[1:].isnumeric()
            else token.rstrip("!")
        )
        words, cost = self._finish(
            self._paths(symbols, known=True, all_leet=True), known=True
        )
        if min(map(len, words), default=0) < _MIN_WORD_LETTERS:
            return numbers
        literal_cost = min(
            self._cost(separator.join(numbers)) for separator in (" ", "")
        )
        literal_cost += _STRAY_SIGN * sum(
            char in LEETSPEAK for char in _AMOUNT.sub("", token)
        )
        return (
            words
            if cost - _LEET * sum(map(len, words)) + _WHOLLY_LEET < literal_cost
            else numbers
        )

    def _cost(self, words: str) -> float:
        if words not in self._word_costs:
            self._word_costs[words] = self.read(" ", words + " ")[1]
        return self._word_costs[words]

    def _probability(self, ngram: str) -> float:
        """Return P(last character | context), smoothed by interpolating with lower orders."""
        backoff_prob = self._probability(ngram[1:]) if ngram[1:] else _UNSEEN_CHARACTER
        context_freq = (
            self._counts.get(ngram[:-1], 0) if ngram[1:] else self._n_characters
        )
        # Spaces were counted at both ends of each word, but only the leading one is a context.
        context_freq = context_freq / 2 if ngram[:-1] == " " else context_freq
        return (self._counts.get(ngram, 0) + _SMOOTHING * backoff_prob) / (
            context_freq + _SMOOTHING
        )

    def read(
        self, context: str, candidate: str, known: bool = False
    ) -> tuple[str, float]:
        """Score a candidate and return the updated context and the language model cost.

        If ``known`` is true, an unseen n-gram has infinite cost.
        """
        total = 0.0
        for character in candidate:
            ngram = context + character
            if ngram != "  ":
                if known and ngram not in self._counts:
                    return context, math.inf
                if ngram not in self._costs:
                    self._costs[ngram] = -math.log(self._probability(ngram))
                total += self._costs[ngram]
            context = " " if character == " " else ngram[1 - ORDER :]
        return context, total

    def _paths(self, token: str, known: bool = False, all_leet: bool = False) -> dict:
        """Map each final context to its best path's cost and replacements, in reverse order."""
        paths = {" ": (0.0, ())}
        if not _AMBIGUOUS_CHARACTERS.search(token):
            return self._advance(paths, [(token, 0)], known)
        for run in _RUN.finditer(token):
            options = [(run[1], 0)] if run[1] else readings(run[3], len(run[0]))
            if known and (run[0].isnumeric() or (all_leet and run[3] in LEETSPEAK)):
                options = [option for option in options if option[0].isalpha()]
            if all_leet and run[0].isnumeric() and " " not in token:
                # Repeated digits are common in numbers, so don't treat them as an elongated letter.
                options = [
                    option for option in options if len(option[0]) == len(run[0])
                ]
            if not (paths := self._advance(paths, options, known)):
                break
        return paths

    def _advance(
        self, paths: dict, options: list[tuple[str, float]], known: bool
    ) -> dict:
        extended = {}
        cutoff = min([cost for cost, _ in paths.values()], default=0) + _BEAM_WIDTH
        for context, (path_cost, backpointer) in paths.items():
            for candidate, penalty in options if path_cost <= cutoff else ():
                next_context, cost = self.read(context, candidate, known)
                cost += path_cost + penalty
                if cost < (
                    extended[next_context][0] if next_context in extended else math.inf
                ):
                    extended[next_context] = cost, (candidate, backpointer)
        return extended

    def _finish(self, paths: dict, known: bool = False) -> tuple[list[str], float]:
        """Append the final word boundary and return the best path's words and cost."""
        cost, backpointer = self._advance(paths, [(" ", 0)], known).get(
            " ", (math.inf, ())
        )
        parts = []
        while backpointer:
            part, backpointer = backpointer
            parts.append(part)
        return "".join(reversed(parts)).split(), cost


def _find_spaced_letter_spans(words: TokenisedTexts) -> Iterator[tuple[int, int]]:
    """Find spans within each text where every token is a single, possibly repeated, character."""
    is_single = pc.utf8_length(words.vocabulary).to_numpy() == 1
    non_alnum = np.flatnonzero(pc.invert(pc.ascii_is_alnum(words.vocabulary)))
    is_single[non_alnum] = pc.match_substring_regex(
        words.vocabulary.take(non_alnum), r"^\pP*.\pP*$"
    )
    trimmed = pc.ascii_trim(words.vocabulary, _EDGE_PUNCTUATION + "!(")
    doubled = np.flatnonzero(
        pc.equal(*(pc.utf8_slice_codeunits(trimmed, n, n + 1) for n in (0, 1)))
    )
    for code, token in zip(doubled, as_strings(trimmed.take(doubled))):
        is_single[code] |= bool(_REPEATED_CHARACTER.fullmatch(token))
    is_single = is_single[words.codes]
    continues_span = (
        is_single & np.roll(is_single, 1) & (segment_positions(words.lengths) > 0)
    )
    starts = np.flatnonzero(is_single & ~continues_span)
    ends = np.flatnonzero(is_single & ~np.roll(continues_span, -1)) + 1
    long_enough = ends - starts >= _MIN_SPACED_LETTERS
    return zip(starts[long_enough], ends[long_enough])


def _compute_cost_budgets(thresholds: np.ndarray, min_costs: np.ndarray) -> np.ndarray:
    """Return the maximum prefix cost at each position that can stay under a later threshold.

    Each token up to that threshold adds at least its ``min_costs`` entry. The end position gets 0.
    """
    cumulative_costs = np.cumsum(min_costs)
    max_slack = np.maximum.accumulate((thresholds - cumulative_costs)[::-1])[::-1]
    return np.append(max_slack + cumulative_costs - min_costs, 0)


def _find_split_word_starts(
    variants: list[pa.Array],
    codes: np.ndarray,
    joinable: np.ndarray,
    automaton: _NgramAutomaton,
) -> np.ndarray:
    """Find candidate start positions of split words, so that only those need decoding.

    Each token is extended with the following ``joinable`` tokens while they could form one word.
    It is a candidate if that word is more likely than one of its parts. Additional spelling
    ``variants`` are only scored where they differ from the first.
    """
    differs = np.any(
        [np.array(pc.not_equal(variant, variants[0])) for variant in variants[1:]],
        axis=0,
    )
    is_candidate = np.zeros(len(codes), bool)
    rescore = differs[codes]
    initial = np.full(len(differs), automaton.start)
    alternates = [variant.filter(differs) for variant in variants[1:]]
    tokens = _Characters(pa.concat_arrays([variants[0], *alternates]))
    token_ids = np.arange(len(initial))
    states, head_costs = automaton.read(initial, tokens.part(0, ORDER - 1), token_ids)
    states, tail_costs = automaton.read(states, tokens.part(ORDER - 1), token_ids)
    costs = head_costs + tail_costs
    word_costs = costs + automaton.end_costs[states]
    # After its first ORDER - 1 characters, a token's cost is independent of the preceding text.
    has_tail = ~differs & (states >= 0) & (tokens.lengths[token_ids] >= ORDER)
    tokens.stop_after(ORDER - 1, token_ids[has_tail])
    tail_costs[~has_tail] = 0
    thresholds = np.where(
        differs, automaton.dearest, np.minimum(word_costs, automaton.dearest)
    )
    budgets = _compute_cost_budgets(thresholds[codes], tail_costs[codes])
    limit = np.maximum(budgets[1:-1], word_costs[codes[:-1]] - tail_costs[codes[1:]])
    starts = np.flatnonzero(
        joinable[1:-1] & (rescore[:-1] | rescore[1:] | (costs[codes[:-1]] < limit))
    )
    for variant_idx in range(len(variants)):
        if variant_idx:
            token_ids[differs] = (
                len(initial)
                + (variant_idx - 1) * differs.sum()
                + np.arange(differs.sum())
            )
            states[differs], costs[differs] = automaton.read(
                initial[differs], tokens, token_ids[differs]
            )
        lengths = tokens.lengths[token_ids]
        state, cost, max_part_cost, size = (
            x[codes[starts]] for x in (states, costs, word_costs, lengths)
        )
        pos, n_parts = starts, 1
        while len(pos):
            part = codes[pos + n_parts]
            state, step_cost = automaton.read(state, tokens, token_ids[part])
            rescore[pos[differs[part]]] = True
            state = np.where(has_tail[part] & (state >= 0), states[part], state)
            cost += step_cost + tail_costs[part]
            active = np.flatnonzero(cost < automaton.dearest)
            pos, state, cost, part = (x.take(active) for x in (pos, state, cost, part))
            max_part_cost, size = (
                np.maximum(max_part_cost[active], word_costs[part]),
                size[active] + lengths[part],
            )
            is_word = cost + automaton.end_costs[state] < np.minimum(
                max_part_cost, automaton.dearest
            )
            is_candidate[pos[is_word]] = True
            n_parts += 1
            can_extend = (
                cost < np.maximum(max_part_cost, budgets[pos + n_parts])
            ) & ~is_word
            pending = np.flatnonzero(
                joinable[pos + n_parts] & can_extend & (size < _MAX_WORD_LETTERS)
            )
            pos, state, cost, max_part_cost, size = (
                x.take(pending) for x in (pos, state, cost, max_part_cost, size)
            )
        starts = starts[rescore[starts] & ~is_candidate[starts]]
    return np.flatnonzero(is_candidate)


def _build_spelling_variants(tokens: pa.Array, restored: pa.Array) -> list[pa.Array]:
    """Return the tokens as restored, as written, and with each symbol's first or last letter."""
    trimmed = pc.ascii_trim(tokens, "!(")
    rtrimmed = pc.ascii_rtrim(tokens, "!")
    non_alpha = ~np.array(
        pc.and_(pc.ascii_is_alpha(tokens), pc.ascii_is_alpha(restored))
    )
    is_word = np.ones(len(tokens), bool)
    has_leet = np.zeros(len(tokens), bool)
    is_word[non_alpha] = pc.match_substring_regex(restored.filter(non_alpha), "^[^ ]+$")
    has_leet[non_alpha] = pc.match_substring_regex(
        rtrimmed.filter(non_alpha), f"[{''.join(LEETSPEAK)}]"
    )
    variants = [pc.if_else(is_word, restored, trimmed), trimmed]
    for letter_idx in (0, -1):
        table = str.maketrans(
            {symbol: letters[letter_idx] for symbol, letters in LEETSPEAK.items()}
        )
        translated = [
            token.translate(table) for token in as_strings(rtrimmed.filter(has_leet))
        ]
        variants.append(
            pc.replace_with_mask(trimmed, has_leet, pa.array(translated, pa.string()))
        )
    return variants


def _find_split_words(
    starts: np.ndarray,
    tokens: np.ndarray,
    codes: np.ndarray,
    joinable: np.ndarray,
    decoder: Decoder,
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, word)`` for the longest split word at each start, skipping overlaps."""
    longest, n_parts = {}, 1
    while len(starts := starts[joinable[starts + n_parts]]):
        n_parts, words = n_parts + 1, []
        for batch in np.array_split(starts, len(starts) // _MAX_BATCH + 1):
            parts = (tokens[codes[batch + offset]] for offset in range(n_parts))
            words += decoder.rejoin_all([*zip(*parts)])
        longest |= {
            pos: (pos + n_parts, word)
            for pos, word in zip(starts.tolist(), words)
            if word
        }
        starts = starts[[word is not None for word in words]]
    prev_end = 0
    for start, (end, word) in sorted(longest.items()):
        if start >= prev_end:
            yield start, end, word
            prev_end = end


def _linked(words: TokenisedTexts, is_unmerged: np.ndarray) -> np.ndarray:
    """Flag unmerged tokens that follow another with only whitespace between, then append False."""
    open_left, open_right = (
        np.array(pc.equal(trim(words.vocabulary, _EDGE_PUNCTUATION), words.vocabulary))[
            words.codes
        ]
        for trim in (pc.ascii_ltrim, pc.ascii_rtrim)
    )
    joinable = (
        open_left
        & is_unmerged
        & np.roll(open_right & is_unmerged, 1)
        & (segment_positions(words.lengths) > 0)
    )
    return np.append(joinable, False)


def restore_texts(texts: pa.Array, decoder: Decoder) -> pa.Array:
    """Deobfuscate each text into lower-case words, decoding each distinct token once."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.ascii_trim(words.vocabulary, _EDGE_PUNCTUATION).dictionary_encode()
    tokens = as_strings(trimmed.dictionary)
    codes = trimmed.indices.to_numpy()[words.codes]
    is_ambiguous = np.zeros(len(tokens), bool)
    is_ambiguous[_Characters(trimmed.dictionary).in_doubt()] = True
    decoded = pa.array(decoder.restore_all(tokens[is_ambiguous].tolist()), pa.string())
    restored_tokens = pc.replace_with_mask(trimmed.dictionary, is_ambiguous, decoded)
    merged_spans, is_unmerged = [], np.ones(len(codes), bool)
    for start, end in _find_spaced_letter_spans(words):
        merged_spans.append(
            (start, end, decoder.restore(" ".join(tokens[codes[start:end]])))
        )
        is_unmerged[start:end] = False
    variants = _build_spelling_variants(trimmed.dictionary, restored_tokens)
    joinable = _linked(words, is_unmerged)
    starts = _find_split_word_starts(variants, codes, joinable, decoder.known_runs)
    merged_spans += _find_split_words(starts, tokens, codes, joinable, decoder)
    for code, (start, end, _) in enumerate(merged_spans, len(tokens) + 1):
        codes[start], codes[start + 1 : end] = code, len(tokens)
    vocabulary = pa.concat_arrays(
        [restored_tokens, pa.array(["", *(word for _, _, word in merged_spans)])]
    )
    non_empty = pc.binary_length(vocabulary).to_numpy()[codes] > 0
    lengths = np.bincount(segment_ids(words.lengths)[non_empty], minlength=len(texts))
    return pc.binary_join(as_lists(vocabulary.take(codes[non_empty]), lengths), " ")


def restore_text_column(
    spark: SparkSession, text: Column, characters: dict[str, int]
) -> Column:
    """Deobfuscate a non-null text column into space-separated lower-case words without punctuation.

    Whitespace may be removed between three or more consecutive single or repeated characters.
    Longer fragments are merged if they form a known word more likely than the least likely of them.
    """
    # Workers reuse broadcast values across tasks, which also preserves the decoder's caches.
    decoder = spark.sparkContext.broadcast(Decoder(characters))

    def restore(texts: pa.Array) -> pa.Array:
        return restore_texts(texts, decoder.value)

    return make_text_udf(restore, "string")(text)
