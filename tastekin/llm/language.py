"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its longest known character n-grams (Jauhiainen
et al. 2016). Frequencies are counted in Spark, and documents are scored without a shuffle.

Some language always scores highest, even for text in an unsupported language. Such text is detected
by its vocabulary coverage, which is far lower than is typical for the predicted language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    log,
    struct,
)

from tastekin.llm.documents import (
    bounded_sample,
    pack_columns,
    text_column,
    unpack_columns,
)
from tastekin.llm.words import (
    TokenisedTexts,
    as_strings,
    count_character_ngrams,
    segment_ids,
    split_words,
    make_text_udf,
    count_words,
)
from tastekin.sources.scratch import materialize

UNDETERMINED = "und"

_WHOLE_WORD = 0
_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Smoothing: features unseen in a language get this fraction of the minimum frequency.
_UNSEEN_SHARE = 0.2
# Pseudocount of in-vocabulary words per text, so that a few rare words cannot get it rejected.
_CREDITED_WORDS = 10


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` by descending training size, and a table of ``order, feature, evidence``.

    ``order`` is the character n-gram length, or 0 for a whole word. ``evidence`` lists ``language,
    gain`` for each language with the feature; gain is the log ratio of its frequency to that of an
    unseen feature. ``coverage`` is each language's expected in-vocabulary rate on new text.
    """

    languages: tuple[str, ...]
    features: pa.Table
    coverage: tuple[float, ...]


def _tokenise_letters(texts: pa.Array) -> TokenisedTexts:
    letters = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    return split_words(letters, _NOT_LETTERS)


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 5000,
    max_ngram_length: int = 5,
    min_frequency: float = 5e-6,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on at most ``documents_per_language`` ``doc_id, text, lang`` rows per language.

    Rows with a null language are ignored. Each language keeps the words and n-grams whose relative
    frequency within their order is at least ``min_frequency``. The model is then pruned to at most
    ``max_entries`` of the most frequent entries.
    """
    sample = bounded_sample(labelled_df, documents_per_language, per="lang")
    words = materialize(
        count_words(sample, _tokenise_letters, col("lang")), "language-words"
    )
    ngrams = count_character_ngrams(words, max_ngram_length).filter("gram != ' '")
    counts = words.selectExpr(
        "group", f"{_WHOLE_WORD} AS order", "word AS feature", "times"
    )
    counts = counts.union(ngrams.selectExpr("group", "length(gram)", "gram", "times"))
    counts = materialize(counts, "language-features")

    sizes = words.groupBy("group").agg(F.sum("times").alias("size")).collect()
    languages = [
        name for name, _ in sorted(sizes, key=lambda row: (-row["size"], row["group"]))
    ]
    lang_index = array_position(lit(languages).cast("array<string>"), col("group")) - 1
    gain = log(col("frequency") / (min_frequency * _UNSEEN_SHARE))
    evidence = struct(
        lang_index.cast("int").alias("language"), gain.cast("float").alias("gain")
    )
    totals = counts.groupBy("group", "order").agg(F.sum("times").alias("total"))
    entries = counts.join(broadcast(totals), ["group", "order"])
    entries = entries.withColumn("frequency", col("times") / col("total"))
    threshold = _find_frequency_threshold(entries, min_frequency, max_entries)
    pruned = entries.filter(col("frequency") >= threshold)
    features = pruned.groupBy("order", "feature").agg(
        collect_list(evidence).alias("evidence")
    )
    # Good-Turing: singleton words estimate the probability mass of unseen words (Good 1953).
    non_singletons = pruned.filter(f"order = {_WHOLE_WORD} AND times > 1").groupBy(
        "group"
    )
    coverage_by_lang = dict(
        non_singletons.agg(expr("sum(times) / max(total)")).collect()
    )
    coverage = tuple(coverage_by_lang.get(name, 0.0) for name in languages)
    return LanguageModel(tuple(languages), features.toArrow(), coverage)


def _find_frequency_threshold(
    entries: DataFrame, threshold: float, max_entries: int
) -> float:
    """Double ``threshold`` until at most ``max_entries`` entries meet it, and return it."""
    while entries.filter(col("frequency") >= threshold).count() > max_entries:
        threshold *= 2
    return threshold


def _score_words(
    words: pa.Array, tables: dict[int, tuple], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's gains from the first matching table, and a mask of whole-word matches."""
    scores = np.zeros((len(words), n_languages), np.float32)
    pending = np.arange(len(words))
    is_word_match = np.zeros(len(words), bool)
    for order, (features, evidence) in tables.items():
        lookup_keys, word_ids = words.take(pending), pending
        if order != _WHOLE_WORD:
            padded = [f" {word} " for word in as_strings(lookup_keys)]
            ngrams = [
                word[i : i + order]
                for word in padded
                for i in range(len(word) - order + 1)
            ]
            ngram_counts = np.maximum(
                pc.utf8_length(lookup_keys).to_numpy() + 3 - order, 0
            )
            lookup_keys, word_ids = pa.array(ngrams, pa.string()), np.repeat(
                pending, ngram_counts
            )
        rows = pc.index_in(lookup_keys, features).fill_null(-1).to_numpy()
        word_ids = word_ids[rows >= 0]
        hits = evidence.take(rows[rows >= 0])
        n_hits = np.bincount(word_ids, minlength=len(words))
        word_ids = word_ids[segment_ids(hits.value_lengths().to_numpy())]
        entries = hits.flatten()
        gains = (entries.field("gain").to_numpy() / n_hits[word_ids]).astype(np.float32)
        flat_indices = word_ids * n_languages + entries.field("language").to_numpy()
        np.add.at(scores.ravel(), flat_indices, gains)
        pending = pending[n_hits[pending] == 0]
        is_word_match[word_ids] = order == _WHOLE_WORD
    return scores, is_word_match


def _compute_familiarity(
    words: TokenisedTexts, in_vocab: np.ndarray, coverage: np.ndarray
) -> np.ndarray:
    """Return each text's ratio of observed to expected vocabulary coverage.

    The ratio is smoothed towards 1 for texts with few distinct words.
    """
    text_ids = segment_ids(words.lengths)
    n_texts = len(words.lengths)
    in_vocab_rate = np.bincount(text_ids, in_vocab, n_texts) / np.maximum(
        words.lengths, 1
    )
    text_word_keys = np.sort(text_ids * len(words.vocabulary) + words.codes)
    n_unique = np.bincount(text_ids, np.diff(text_word_keys, prepend=-1) != 0, n_texts)
    return (in_vocab_rate * n_unique + _CREDITED_WORDS) / (
        coverage * n_unique + _CREDITED_WORDS
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a ``verdict`` struct of ``lang_pred, score, familiarity`` for the ``text`` column."""
    tables = {}
    orders = pc.unique(model.features["order"]).to_pylist()
    for order in sorted(orders, key=lambda order: (order != _WHOLE_WORD, -order)):
        table = model.features.filter(pc.field("order") == order)
        tables[order] = (
            table["feature"].combine_chunks(),
            table["evidence"].combine_chunks(),
        )
    tables_bc = spark.sparkContext.broadcast(tables)
    languages = model.languages
    coverage = np.array([*model.coverage, 0])

    def predict_batch(texts: pa.Array) -> pa.Array:
        words = _tokenise_letters(texts)
        scores, in_vocab = _score_words(
            words.vocabulary, tables_bc.value, max(len(languages), 1)
        )
        logits = np.column_stack([words.sums(lang_scores) for lang_scores in scores.T])
        # Words in a text are far from independent, so divide by the square root of the word count.
        logits = logits / np.sqrt(np.maximum(words.lengths, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        scorable = np.array(pc.match_substring_regex(texts, r"\pL")) & bool(languages)
        best = logits.argmax(axis=1)
        labels = pa.array([*languages, UNDETERMINED]).take(
            np.where(scorable, best, len(languages))
        )
        gains = scores[words.codes, np.repeat(best, words.lengths)]
        familiarity = _compute_familiarity(
            words, in_vocab[words.codes] & (gains > 0), coverage[best]
        )
        fields = [labels, pa.array(confidence * scorable), pa.array(familiarity)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "familiarity"])

    return_type = "struct<lang_pred: string, score: double, familiarity: double>"
    return make_text_udf(predict_batch, return_type)(text_column()).alias("verdict")


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties, such as for an unseen script, go to the language with the most training
    text and score one over the number of tied languages. Duplicate rows get the same prediction.
    Other columns are preserved unless they clash with an output name; empty input gives no rows.
    """
    predictions = pack_columns(
        documents, _predict_language(documents.sparkSession, model)
    )
    return unpack_columns(predictions.select("row", "verdict.*"), "lang_pred", "score")


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.3,
) -> DataFrame:
    """Keep the rows whose language score exceeds ``min_score``, preserving all columns.

    A text is also dropped as gibberish or an unsupported language if its in-vocabulary rate is
    below ``min_familiarity`` times the expected rate for the predicted language. This check is
    lenient for texts with few distinct words. Null texts and texts without letters are dropped.
    """
    predictions = pack_columns(
        documents, _predict_language(documents.sparkSession, model)
    )
    is_known = (
        f"verdict.score > {min_score} AND verdict.familiarity >= {min_familiarity}"
    )
    return unpack_columns(predictions.filter(is_known))
