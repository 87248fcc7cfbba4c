"""Attach group-level aggregates to each row, with handling for skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window

from tastekin.operators.joins import skew_safe_join
from tastekin.settings import HOT_KEY_ROWS
from tastekin.sources.scratch import materialize

AttachAggregates = Callable[[DataFrame, dict[str, Column]], DataFrame]


def apply_with_group_aggregates(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, AttachAggregates], DataFrame],
) -> DataFrame:
    """Run ``transform(df, attach)``, where ``attach`` adds named aggregates grouped by ``key``.

    Regular keys are shuffled once and use window functions, however often ``attach`` is called.
    Hot-key rows stay distributed across partitions: their partial aggregates are merged and joined back.
    """

    def attach_by_window(frame: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        window = Window.partitionBy(key)
        return frame.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    hot_keys = (
        df.groupBy(key).count().filter(f"count > {HOT_KEY_ROWS.of(df.sparkSession)}")
    )
    if hot_keys.isEmpty():
        return transform(df.repartition(key), attach_by_window)
    hot_keys = materialize(hot_keys.select(key), "hot-keys")
    n_hot = hot_keys.count()

    def attach_by_join(frame: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        aggregated = frame.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return skew_safe_join(frame, aggregated, key, table_rows=n_hot)

    regular = transform(
        skew_safe_join(df, hot_keys, key, "left_anti", n_hot).repartition(key),
        attach_by_window,
    )
    return regular.unionByName(
        transform(skew_safe_join(df, hot_keys, key, "left_semi", n_hot), attach_by_join)
    )
