"""Tests for deobfuscation and toxicity scoring. All toxic and obfuscated texts are synthetic."""

import random
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm import deobfuscation, queries
from tastekin.llm.deobfuscation import Decoder, restore_texts
from tastekin.llm.toxicity import fit_toxicity, score_toxicity
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    to_pandas,
    generate_text,
    read_pandas_table,
    to_string_array,
    create_texts_df,
    vocabulary,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nitwit", "buffoon", "useless", "slob"]
WORDS = ["a", "you", "good", "letter", "was", *vocabulary(300)]

OBFUSCATION_CASES = {
    "N1TW1T": "nitwit",
    "n!7wi+!!!": "nitwit",
    "u$ele$$": "useless",
    "5l08": "slob",
    "s1ob": "slob",
    "buff00n": "buffoon",
    "you n i t w i t.": "you nitwit",
    "s l 0 b\tn i t w i t": "slob nitwit",
    "u.s.e.l.e.s.s": "useless",
    "nit\u200bwit": "nitwit",
    "n*tw*t": "nitwit",
    "niiiiitwitt": "nitwit",
    "buffffooooon": "buffoon",
    "5108": "slob",
    "you 5 1 0 8!": "you slob",
    "$|*8": "slob",
    "nn ii tt ww ii tt": "nitwit",
    "you nit wit.": "you nitwit",
    "a buf fo on was": "a buffoon was",
    "u$e l3ss": "useless",
}
BENIGN_CASES = {
    "A good letter, you... was $100!": "a good letter you was 100",
    "(good) letter/you": "good letter you",
    "?!": "",
    "was 2024, 3.14 or 555-0199 *** 1 2 3": "was 2024 3 14 or 555 0199 1 2 3",
    "": "",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, WORDS, 60) for _ in range(400)]
    texts[:60] = [f"{text} {INSULTS[i % 4]}" for i, text in enumerate(texts[:60])]
    texts += ["bystander nitwit " + generate_text(rng, vocabulary(99, 9), 80)] * 50 + [
        None,
        "slob",
    ]
    labels = [(i, int(i < 60 or 400 <= i < 450)) for i in range(451)] + [
        (451, None),
        (None, 1),
    ]
    documents = with_clashing_columns(create_texts_df(spark, texts))
    return fit_toxicity(documents, create_df(spark, labels * 2, LABELS_SCHEMA))


def test_restores_obfuscated_words_and_preserves_benign_words(model):
    cases = OBFUSCATION_CASES | BENIGN_CASES
    restored = restore_texts(to_string_array(list(cases)), Decoder(model.characters))
    assert dict(zip(cases, restored.to_pylist())) == cases


def test_decodes_symbols_but_preserves_common_numbers_and_word_pairs(spark):
    texts = ["ass useless idiot " * 20 + "use less room 455 " * 40, "@$$ idi ot"]
    decoder = Decoder(deobfuscation.fit_character_model(create_texts_df(spark, texts)))
    cases = {
        "@$$": "ass",
        "idi ot": "idiot",
        "ii dd ii oo tt": "idiot",
        "room 455": "room 455",
        "use less": "use less",
        "idi. ot": "idi ot",
        "idi": "idi",
        "ot": "ot",
    }
    assert (
        dict(
            zip(cases, restore_texts(to_string_array(list(cases)), decoder).to_pylist())
        )
        == cases
    )


def test_does_not_merge_letters_across_texts(model):
    texts = ["s l", "o b", "n", "i", "t"]
    assert (
        restore_texts(to_string_array(texts), Decoder(model.characters)).to_pylist()
        == texts
    )


@settings(deadline=None)
@given(token=st.text("slobo01$.", min_size=1, max_size=6))
def test_decoder_finds_minimum_cost_path(model, token):
    decoder, token, costs = Decoder(model.characters), "s" + token, {}
    run_candidates = (
        deobfuscation.readings(char, len(list(run))) for char, run in groupby(token)
    )
    for path in product(*run_candidates):
        words = " ".join("".join(candidate for candidate, _ in path).split())
        cost = decoder.read(" ", words + " ")[1] + sum(penalty for _, penalty in path)
        costs[words] = min(cost, costs.get(words, cost))
    assert costs[decoder.restore(token)] == pytest.approx(min(costs.values()))


def test_flags_obfuscated_insults_at_any_offset_but_not_clean_texts(spark, model):
    filler = generate_text(random.Random(9), WORDS, 50) + " "
    toxic = [filler + obfuscated for obfuscated in OBFUSCATION_CASES] + [
        filler * 20_000 + "5lob"
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *BENIGN_CASES,
        filler * 100,
        "bystander",
        "1$" * 5000 + "x",
    ]
    scored = score_toxicity(
        with_clashing_columns(create_texts_df(spark, toxic + clean)), model
    )
    predictions = [
        score >= 0.7
        for _, score in collect_sorted_rows(scored.select("doc_id", "score"))
    ]
    assert predictions == [True] * len(toxic) + [False] * len(clean)
    assert_clashing_columns_kept(scored.where("doc_id = 0"))


def test_character_model_keeps_most_frequent_ngrams_within_limit(spark):
    ngram_counts = deobfuscation.fit_character_model(
        create_texts_df(spark, ["a a a b", None]), max_grams=6
    )
    assert ngram_counts == {" ": 8, "a": 3, " a": 3, "a ": 3, " a ": 3}


def test_restores_rare_insult_among_many_more_frequent_ngrams(spark):
    alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = [" ".join(vocabulary(25_000, 3, alphabet))] * 2 + ["sip silo " * 2, "slob"]
    ngram_counts = deobfuscation.fit_character_model(create_texts_df(spark, texts))
    assert Decoder(ngram_counts).restore("s1ob") == "slob"
    assert len(ngram_counts) > 300_000 and ngram_counts[" slob"] == 1


def test_restores_words_seen_only_in_unlabelled_texts(spark):
    documents = create_texts_df(
        spark, ["good letter", "you slob", *["quixotic jellyfish"] * 20]
    )
    fitted_model = fit_toxicity(
        documents, create_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    )
    scored = score_toxicity(
        create_texts_df(spark, ["qu1x0t1c j3llyf1shhh"]), fitted_model
    )
    assert scored.first().restored == "quixotic jellyfish"


def test_flags_single_insult_when_trained_only_on_pairs(spark):
    rng = random.Random(11)
    texts = [generate_text(rng, WORDS, 30) for _ in range(600)]
    texts[:150] = [" ".join([text, *rng.sample(INSULTS, 2)]) for text in texts[:150]]
    labels = create_df(spark, [(i, int(i < 150)) for i in range(600)], LABELS_SCHEMA)
    fitted_model = fit_toxicity(create_texts_df(spark, texts), labels)
    scored = score_toxicity(create_texts_df(spark, INSULTS), fitted_model)
    assert all(row.score >= 0.7 for row in scored.collect())


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, low, high):
    documents = create_texts_df(spark, ["one w0rd", "another"])
    scored = score_toxicity(
        documents, fit_toxicity(documents, create_df(spark, labels, LABELS_SCHEMA))
    )
    ((score,),) = set(collect_sorted_rows(scored.select("score")))
    assert low <= score <= high


def test_accuracy_on_held_out_labels(spark, medium_data):
    result = to_pandas(queries.document_toxicity(spark, medium_data))
    assert (result.predicted == (result.score >= 0.7)).all()
    holdout = result[result.held_out].merge(read_pandas_table(medium_data, "labels"))
    recall_by_class = (holdout.predicted == holdout.toxic).groupby(holdout.toxic).mean()
    assert recall_by_class[0] >= 0.98 and recall_by_class[1] >= 0.6
