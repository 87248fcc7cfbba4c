"""Tests for counting and looking up a partition's n-grams without exploding them into rows."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm import backoff_model
from tastekin.sources.scratch import materialize
from tests.llm.corpus import create_texts_df

GRAMS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@settings(deadline=None)
@given(
    st.lists(st.dictionaries(GRAMS, st.integers(0, 2**31 - 1), min_size=1), min_size=1)
)
def test_ngram_counts_exclude_own_block(blocks):
    columns = {
        "block": list(range(len(blocks))),
        "first_slot": [10 * block_id for block_id in range(len(blocks))],
        "grams": pa.array([list(block) for block in blocks], pa.list_(pa.int64())),
        "times": pa.array(
            [list(block.values()) for block in blocks], pa.list_(pa.int32())
        ),
    }
    actual = {
        (row["block"], slot): count
        for row in backoff_model._count_partition_ngrams(pa.table(columns)).to_pylist()
        for slot, count in zip(accumulate(row["steps"]), row["counts"], strict=True)
    }
    assert actual == {
        (block_id, slot): count
        for block_id, block in enumerate(blocks)
        for slot, ngram in enumerate(block, 10 * block_id)
        if (count := sum(other.get(ngram, 0) for other in blocks) - block[ngram])
    }


def test_ngrams_are_counted_without_explode(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(backoff_model, "materialize", explain_and_materialize)
    assert (
        backoff_model.compute_backoff_scores(
            create_texts_df(spark, ["a b c", "a b d"])
        ).count()
        == 2
    )
    plans = capsys.readouterr().out
    assert "Exchange" in plans and "Generate" not in plans
