"""Tests that only potentially obfuscated tokens are decoded individually."""

import random
from collections import Counter
from itertools import batched

import pyarrow as pa

from tastekin.llm import deobfuscation
from tastekin.llm.deobfuscation import Decoder, fit_character_model, restore_texts


def test_plain_tokens_bypass_decoder(monkeypatch):
    decoder = Decoder({" ": 2, "a": 1, " a": 1, "a ": 1, " a ": 1})
    decoded_tokens = []
    monkeypatch.setattr(
        decoder, "restore", lambda token: decoded_tokens.append(token) or token
    )
    # The obfuscated words are synthetic test data.
    restore_texts(pa.array(["plain night très sl0b", "", "moon 日本語 x!y"]), decoder)
    assert decoded_tokens == ["sl0b", "moon", "x!y"]


def test_batch_decoding_matches_per_token_decoding(monkeypatch):
    # The words and their obfuscations are synthetic test data.
    rng = random.Random(5)
    syllables = ["slo", "bet", "tal", "li", "né", "os", "sa", "ig"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(6000)]
    padded = [f" {word} " for word in words]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )

    def obfuscate(word):
        pos = rng.randrange(len(word))
        noise = rng.choice([*"10@$|.*7日", " ", " ", " | ", "ll"])
        return word[:pos] + noise + word[pos + rng.randrange(2) :]

    texts = pa.array([" ".join(map(obfuscate, chunk)) for chunk in batched(words, 20)])

    def run_decoder(min_batch):
        decoder, calls = Decoder(dict(counts)), []
        original_paths = decoder._paths
        monkeypatch.setattr(
            decoder,
            "_paths",
            lambda *a, **k: calls.append(a) or original_paths(*a, **k),
        )
        monkeypatch.setattr(deobfuscation, "_MIN_BATCH", min_batch, raising=False)
        return restore_texts(texts, decoder).to_pylist(), len(calls)

    (batched_texts, batched_calls), (unbatched_texts, unbatched_calls) = run_decoder(
        128
    ), run_decoder(10**9)
    assert batched_texts == unbatched_texts
    assert batched_calls < unbatched_calls / 5


def test_does_not_rejoin_separate_words():
    # The words are synthetic test data.
    words = [
        f"{stem}{suffix}" for stem in ("slob", "tald", "nerk") for suffix in "aeiou"
    ]
    decoder = Decoder(dict(_count_char_ngrams(words * 50)))
    word_pairs = [(left, "|", right) for left in words for right in words]
    result = decoder.rejoin_all([*word_pairs, ("sl", "|", "ob"), ("sl", "oba")])
    assert result == [None] * len(word_pairs) + ["", "sloba"]


def test_char_ngram_counts_are_exact_for_unicode_text(spark):
    texts = ["a Bb,a", "", None, "?!", "Très 日本語 x😀y𝒳z9", "a\0b " + "long" * 60]
    words = ["a", "bb", "a", "très", "日本語", "x😀y𝒳z9", "a", "b", "long" * 60]
    documents = spark.createDataFrame([(text,) for text in texts], "text string")
    assert fit_character_model(documents) == _count_char_ngrams(words)


def _count_char_ngrams(words):
    padded = [f" {word} " for word in words]
    return Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 6)
        for i in range(len(word) - n + 1)
    )
