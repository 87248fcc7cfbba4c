"""Test that ranking shuffles only the rows and columns it needs."""

import numpy as np
from tastekin.operators.neighbours import rank_sliced_partners
from tastekin.operators.overlap import Overlap
from tastekin.settings import TILE_PRODUCTS
from tests.folders import collect_sorted_rows


def test_sliced_ranking_prunes_partner_deviation_column(spark, configure, capsys):
    configure({TILE_PRODUCTS.key: 800})
    subjects_df = spark.range(20).selectExpr(
        "-1L AS subject", "id AS link", "1D AS weight"
    )
    partners_df = spark.range(1000).selectExpr(
        "id AS partner", "id % 20 AS link", "id / 1000 AS weight", "1D AS deviation"
    )

    class PlanPrintingOverlap(Overlap):
        def _run(self, tiles, *reduce_args):
            tiles.explain()
            return super()._run(tiles, *reduce_args)

    nearest_df = rank_sliced_partners(
        PlanPrintingOverlap(subjects_df, partners_df, np.not_equal), 2, 1000
    )
    assert collect_sorted_rows(nearest_df) == [(-1, 998, 2, 0.998), (-1, 999, 1, 0.999)]
    plan = capsys.readouterr().out
    assert "weight" in plan and "deviation" not in plan
