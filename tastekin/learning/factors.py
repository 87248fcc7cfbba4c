"""A latent-factor model: global mean + user bias + movie bias + dot product of their factors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, product, starmap

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from tastekin.functions.hashing import hash_bucket, uniform
from tastekin.functions.ratings import MID_RATING, clip_rating, mean_absolute_error
from tastekin.learning.inner_products import top_items_by_inner_product
from tastekin.learning.least_squares import alternating_least_squares
from tastekin.operators.alternating import fit_biases
from tastekin.operators.cleaning import split_holdout
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.locality import assign_communities, add_load_offsets
from tastekin.operators.partitioning import repartition_by_tile, partition_count
from tastekin.operators.ranking import mark_best, add_running_totals
from tastekin.settings import HOT_KEY_ROWS, TILE_RATINGS
from tastekin.sources.scratch import materialize

# Approximate number of ratings per random stream when initialising the factors.
_RATINGS_PER_STREAM = 5_000_000


@dataclass(frozen=True)
class FactorSettings:
    n_factors: int = 8
    regularisation: float = 0.1
    passes: int = 6


def _predict_rating(
    global_mean_df: DataFrame, user_factors: str, item_factors: str
) -> Column:
    offset = expr(
        f"""
        coalesce(user_bias, 0) + coalesce(item_bias, 0) + coalesce(aggregate(
            zip_with({user_factors}, {item_factors}, (p, q) -> p * q), 0D, (a, b) -> a + b), 0)"""
    )
    return clip_rating(global_mean_df.scalar() + offset)


@dataclass(frozen=True)
class FactorModel:
    """A fitted latent-factor model.

    ``keys`` has ``side, key_id, bias, factors``; ``overall`` is one row with ``global_mean``.
    """

    keys: DataFrame
    overall: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        """Fit a model to ``ratings``, which must be unique per user and movie."""
        return ALSTrainer(ratings).fit(settings)

    def _side(self, side: str) -> DataFrame:
        side_df = self.keys.filter(f"side = '{side}'").select(
            "key_id", "bias", "factors"
        )
        return side_df.toDF(f"{side}_id", f"{side}_bias", f"{side}_factors")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column on the rating scale.

        Users and movies not seen in training are treated as having zero bias and factors.
        """
        joined = skew_safe_join(df, self._side("user"), "user_id", "left")
        joined = skew_safe_join(joined, self._side("item"), "item_id", "left")
        prediction = _predict_rating(self.overall, "user_factors", "item_factors")
        return joined.select(*df.columns, prediction.alias("prediction"))

    def recommend(
        self, users: DataFrame, movies: DataFrame, rated: DataFrame, n: int
    ) -> DataFrame:
        """Return each user's exact top ``n`` unrated movies.

        The result has columns ``user_id, rank, item_id, prediction``.
        """
        n_factors = self.keys.agg(F.max(array_size("factors"))).first()[0] or 1

        def get_vectors(keys: DataFrame, side: str) -> DataFrame:
            return keys.join(self._side(side), f"{side}_id", "left").selectExpr(
                f"{side}_id",
                f"coalesce({side}_bias, 0) AS bias",
                f"coalesce({side}_factors, array_repeat(0D, {n_factors})) AS vector",
            )

        users = materialize(get_vectors(users, "user"), "user-vectors")
        items = get_vectors(movies, "item")
        top_items = top_items_by_inner_product(users, items, rated, n).join(
            users, "user_id"
        )
        prediction = clip_rating(self.overall.scalar() + expr("bias + prediction"))
        return top_items.select(
            "user_id", "rank", "item_id", prediction.alias("prediction")
        )


def _order_users_by_community(
    ratings: DataFrame, keys: DataFrame, n_ratings: int
) -> DataFrame:
    """Return the users in ``keys`` with ``load_before``, their rating offset in community order.

    If all ratings fit in one tile, community detection is skipped and offsets are pseudo-random.
    """
    users = keys.filter("side = 'user'").withColumnRenamed("key_id", "user_id")
    if n_ratings <= TILE_RATINGS.of(ratings.sparkSession):
        random_offset = uniform("line", "user_id") * (n_ratings - col("n_ratings"))
        return users.withColumn("load_before", floor(random_offset))
    item_counts = keys.filter("side = 'item'").selectExpr(
        "key_id AS link", "n_ratings AS length"
    )
    communities = assign_communities(
        ratings.selectExpr("user_id AS subject", "item_id AS link"), item_counts
    )
    users = users.selectExpr("*", "user_id AS subject", "n_ratings AS load")
    return add_load_offsets(
        users.join(communities.select("subject", "community"), "subject")
    )


def _group_ratings_by_node(ratings: DataFrame, *node: str) -> DataFrame:
    list_aggs = (
        collect_list(name).alias(f"{name}s") for name in ("other", "offset", "reader")
    )
    return ratings.groupBy(*node).agg(*list_aggs)


class ALSTrainer:
    """Prepares ratings for repeated ALS fits: fits biases, groups by node and assigns tiles.

    ALS solves each node in a single task. To limit skew, a hot user or movie is split into several
    nodes, each with a subset of the ratings, and their factors are averaged. To minimise the factor
    shuffle, users who rate the same movies share a tile and movies are co-located with their raters.
    """

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        ratings = materialize(ratings, "ratings")
        self._n_ratings, mean = ratings.agg(count("*"), avg("rating")).first()
        self._n_tiles = partition_count(spark, self._n_ratings, TILE_RATINGS.of(spark))
        self._overall = ratings.selectExpr(
            f"coalesce(avg(rating), {MID_RATING}D) AS global_mean"
        )
        keys = materialize(fit_biases(ratings, passes=2, shrinkage=3.0), "biases")
        keys = keys.withColumn(
            "n_nodes", ceil(col("n_ratings") / HOT_KEY_ROWS.of(spark))
        )
        keys = add_running_totals(keys, ["side", "key_id"], last_node=col("n_nodes"))
        keys = materialize(keys, "nodes")
        node_ids = "sequence(int(last_node), int(last_node - n_nodes + 1))"
        self._nodes = keys.selectExpr(
            "side",
            "key_id",
            "bias",
            "n_nodes",
            f"posexplode({node_ids}) AS (share, node)",
        )
        centred_ratings = ratings.withColumn(
            "offset", col("rating") - (mean or MID_RATING)
        )
        self._items = self._by_item(centred_ratings, keys)

    def _by_item(self, ratings: DataFrame, keys: DataFrame) -> DataFrame:
        """Group ratings by movie node. ``readers`` holds the user's tile for each rating."""
        edges = skew_safe_join(
            ratings,
            _order_users_by_community(ratings, keys, self._n_ratings),
            "user_id",
        )
        position = "load_before + share * n_ratings div n_nodes"
        edges = edges.withColumn(
            "share", hash_bucket("item_id", col("n_nodes"))
        ).selectExpr(
            "user_id",
            "item_id AS key_id",
            "int(last_node - share) AS other",
            "offset",
            f"int(({position}) * {self._n_tiles} div {self._n_ratings}) AS reader",
        )
        hot_items = keys.filter("side = 'item' AND n_nodes > 1").select(
            "key_id", "n_nodes"
        )
        edges = edges.join(broadcast(hot_items), "key_id", "left").fillna(
            1, ["n_nodes"]
        )
        edges = edges.withColumn("share", hash_bucket("user_id", col("n_nodes")))
        node_key = ["key_id", "share"]
        items = _group_ratings_by_node(edges.repartition(*node_key), *node_key)
        items = items.join(self._nodes.filter("side = 'item'"), node_key).drop(
            "side", "share"
        )
        # A majority vote of three random raters places a movie with its community while keeping
        # the tiles roughly balanced.
        vote_1, vote_2, vote_3 = (
            f"readers[pmod(hash(node, {i}), size(readers))]" for i in range(3)
        )
        tile = expr(f"if({vote_2} = {vote_3}, {vote_2}, {vote_1})")
        return materialize(items, "item-ratings").withColumn("tile", tile)

    def _by_user(self) -> DataFrame:
        explode_expr = "inline(arrays_zip(others, readers, offsets))"
        edges = self._items.selectExpr("node", "tile", explode_expr)
        edges = edges.toDF("other", "reader", "node", "tile", "offset").repartition(
            "node"
        )
        nodes = self._nodes.filter("side = 'user'").drop("side", "share")
        return _group_ratings_by_node(edges, "node", "tile").join(nodes, "node")

    def _start(self, sizes: Sequence[int]) -> DataFrame:
        """Return ``node, factors``: MLlib's seeded initial ALS vectors, concatenated over sizes."""
        n_streams = partition_count(
            self._nodes.sparkSession, self._n_ratings, _RATINGS_PER_STREAM
        )
        users = self._nodes.filter("side = 'user'")
        users = users.selectExpr("node AS user", "node AS item", "0 AS rating")

        def init_factors(size: int) -> DataFrame:
            initial_model = (
                ALS(rank=size, maxIter=0, seed=1).setNumBlocks(n_streams).fit(users)
            )
            return initial_model.userFactors.toDF("node", f"start_{size}")

        joined = reduce(
            lambda left, right: left.join(right, "node"), map(init_factors, set(sizes))
        )
        return joined.select(
            "node", concat(*(f"start_{size}" for size in sizes)).alias("factors")
        )

    def _fitted(self, grid: Sequence[FactorSettings]) -> DataFrame:
        """Fit all settings and concatenate their factors in grid order.

        The result has columns ``side, key_id, bias, factors, tile``.
        """
        passes, *other_passes = {settings.passes for settings in grid}
        if other_passes or passes < 1:
            raise ValueError(
                "all settings need the same number of passes, and at least one"
            )
        if any(settings.regularisation < 0 for settings in grid):
            raise ValueError("the regularisation must not be negative")
        key_cols = ("side", "key_id", "bias")
        sizes = [settings.n_factors for settings in grid]
        if not self._n_ratings:
            return self._nodes.selectExpr(
                *key_cols, "array(0D) AS factors", "0 AS tile"
            )
        sides = self._by_user().join(self._start(sizes), "node"), self._items
        sides = (
            side.withColumn("readers", array_distinct("readers")) for side in sides
        )
        param_grid = [
            (settings.n_factors, settings.regularisation) for settings in grid
        ]
        nodes = alternating_least_squares(*sides, self._n_tiles, param_grid, passes)
        mean_factors = array(*(avg(col("factors")[i]) for i in range(sum(sizes))))
        hot_keys = nodes.filter("n_nodes > 1").groupBy(*key_cols)
        hot_keys = hot_keys.agg(
            mean_factors.alias("factors"), F.min("tile").alias("tile")
        )
        double_factors = col("factors").cast("array<double>")
        unsplit_keys = nodes.filter("n_nodes = 1").select(
            *key_cols, double_factors, "tile"
        )
        return unsplit_keys.union(materialize(hot_keys, "factors"))

    def fit(self, settings: FactorSettings) -> FactorModel:
        return FactorModel(self._fitted([settings]).drop("tile"), self._overall)

    def predict_with_each(
        self, grid: Sequence[FactorSettings], df: DataFrame
    ) -> DataFrame:
        """Fit all settings in the same passes, and add ``prediction_0, prediction_1, ...``.

        Rows are sort-merge joined with the user factors, then shuffled to their movie's tile. Most
        of a user's rows go to the same tile, so the repeated factors compress well in the shuffle.
        A hot movie is salted across several tiles.
        """
        keys = self._fitted(grid)
        sizes = [settings.n_factors for settings in grid]
        users, items = (
            keys.filter(f"side = '{side}'")
            .drop("side")
            .toDF(f"{side}_id", f"{side}_bias", f"{side}_factors", "home")
            for side in ("user", "item")
        )
        n_replicas = ceil(count("*") / HOT_KEY_ROWS.of(df.sparkSession)).cast("int")
        item_tiles = df.groupBy("item_id").agg(n_replicas.alias("copies"))
        item_tiles = item_tiles.join(items.select("item_id", "home"), "item_id", "left")
        base_tile = coalesce("home", hash_bucket("item_id", self._n_tiles))
        item_tiles = materialize(item_tiles.withColumn("home", base_tile), "homes")

        def repartition_with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            input_df = input_df.withColumn("tile", (col("home") + salt) % self._n_tiles)
            return repartition_by_tile(
                input_df.drop("home", "copies", "copy"), self._n_tiles
            )

        joined = skew_safe_join(df, item_tiles, "item_id", "left")
        joined = skew_safe_join(
            joined, users.drop("home").hint("merge"), "user_id", "left"
        )
        items = items.join(
            broadcast(item_tiles.filter("copies > 1").drop("home")), "item_id", "left"
        )
        items = items.selectExpr(
            "*", "explode(sequence(0, coalesce(copies, 1) - 1)) AS copy"
        )
        joined = repartition_with_salt(
            joined, hash_bucket("user_id", col("copies"))
        ).join(repartition_with_salt(items, col("copy")), ["tile", "item_id"], "left")

        def build_prediction(index: int, start: int, size: int) -> Column:
            factor_slices = (
                f"slice({side}_factors, {start}, {size})" for side in ("user", "item")
            )
            return _predict_rating(self._overall, *factor_slices).alias(
                f"prediction_{index}"
            )

        starts = accumulate(sizes, initial=1)
        return joined.select(
            *df.columns, *map(build_prediction, range(len(grid)), starts, sizes)
        )


def tune_factors(
    train: DataFrame,
    test: DataFrame,
    sizes: Sequence[int] = (4, 8),
    regularisations: Sequence[float] = (0.05, 0.1, 0.2),
    validation_fraction: float = 0.1,
) -> DataFrame:
    """Run a grid search and return each setting's validation and test MAE.

    ``is_best`` is based on the validation error, never the test error.
    """
    fit_ratings, validation = split_holdout(
        materialize(train, "ratings"), validation_fraction
    )
    trainer = ALSTrainer(fit_ratings)
    columns = ("user_id", "item_id", "rating")
    eval_ratings = validation.selectExpr(*columns, "true AS is_validation").union(
        test.selectExpr(*columns, "false")
    )
    grid = [FactorSettings(*params) for params in product(sizes, regularisations)]

    def build_trial_metrics(index: int, settings: FactorSettings) -> Column:
        is_validation = col("is_validation")
        prediction = col(f"prediction_{index}")
        return struct(
            lit(settings.n_factors).alias("n_factors"),
            lit(settings.regularisation).alias("regularisation"),
            count_if(is_validation).alias("n_validation"),
            mean_absolute_error(when(is_validation, prediction)).alias(
                "validation_mae"
            ),
            mean_absolute_error(when(~is_validation, prediction)).alias("test_mae"),
        )

    metrics = array(*starmap(build_trial_metrics, enumerate(grid))).alias("trials")
    trials = (
        trainer.predict_with_each(grid, eval_ratings)
        .agg(metrics)
        .select(inline("trials"))
    )
    return mark_best(trials, "validation_mae", "n_factors", "regularisation")
