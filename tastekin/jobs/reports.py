"""Jobs that compute rating statistics or evaluate predictors, and write a JSON report.

Inputs are paths or :class:`~tastekin.sources.inputs.Input` objects. Each job returns its report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tastekin.concurrency import run_concurrently
from tastekin.jobs.imports import parse_delivery, quarantine_bad_lines, filter_by_role
from tastekin.operators.baseline_evaluation import simple_predictor_errors
from tastekin.operators.capacity import (
    MACHINES,
    NEIGHBOURHOOD_SIZES,
    Machine,
    hosting_costs,
    memory_per_user,
)
from tastekin.operators.census import compute_vectors_and_stats
from tastekin.operators.cleaning import filter_valid_ratings
from tastekin.operators.neighbour_evaluation import (
    errors_by_k,
    neighbourhood_report,
    similarity_report,
)
from tastekin.operators.neighbours import LARGE_K
from tastekin.operators.statistics import summarize_mean_spread
from tastekin.sources.inputs import InputError, Source, read_ratings
from tastekin.sources.reports import write_summary
from tastekin.stores.imports import ImportedRatings


def _read_valid_ratings(spark: SparkSession, source: Source) -> DataFrame:
    return filter_valid_ratings(read_ratings(spark, source))


def report_statistics(spark: SparkSession, ratings: Source, report: str) -> DataFrame:
    """Report the global mean rating and the spread of user and movie means around it."""
    return write_summary(
        summarize_mean_spread(_read_valid_ratings(spark, ratings)), report
    )


def report_capacity(
    spark: SparkSession,
    ratings: Source,
    report: str,
    ks: Sequence[int] = NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Report memory usage per user and how many users fit on a small or large machine."""
    return write_summary(
        memory_per_user(_read_valid_ratings(spark, ratings), ks), report
    )


def _read_price_list(spark: SparkSession, path: str) -> list[Machine]:
    schema = (
        "machine string, ram_gb double, cpus double, price double, cost_per_day double"
    )
    prices_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )
    rows = prices_df.collect()
    if not rows or any(None in row or min(row.ram_gb, row.cpus) <= 0 for row in rows):
        raise InputError(
            f"{path} must list machines with memory, processors and both costs"
        )
    return [Machine(*row) for row in rows]


def report_hosting_costs(
    spark: SparkSession,
    ratings: Source,
    report: str,
    ks: Sequence[int] = NEIGHBOURHOOD_SIZES,
    prices: str | None = None,
) -> DataFrame:
    """Report how many machines of each type the model needs, and the buy-vs-rent break-even point.

    ``prices`` is a CSV file with the header ``machine,ram_gb,cpus,price,cost_per_day``.
    """
    machines = _read_price_list(spark, prices) if prices else MACHINES
    return write_summary(
        hosting_costs(_read_valid_ratings(spark, ratings), ks, machines=machines),
        report,
    )


def evaluate_baselines(
    spark: SparkSession, train: Source, test: Source, report: str
) -> DataFrame:
    """Report the test error of the global, user, item and deviation-baseline predictors."""
    return write_summary(
        simple_predictor_errors(
            _read_valid_ratings(spark, train), _read_valid_ratings(spark, test)
        ),
        report,
    )


def evaluate_similarities(
    spark: SparkSession, train: Source, test: Source, report: str
) -> DataFrame:
    """Report test error for cosine and Jaccard weighting, and the cost of all-pairs similarity."""
    return write_summary(
        similarity_report(
            _read_valid_ratings(spark, train), _read_valid_ratings(spark, test)
        ),
        report,
    )


def evaluate_neighbourhoods(
    spark: SparkSession,
    train: Source,
    test: Source,
    report: str,
    ks: Sequence[int] = NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Report error and memory per neighbourhood size, and the smallest that beats the baseline."""
    result = neighbourhood_report(
        _read_valid_ratings(spark, train), _read_valid_ratings(spark, test), ks
    )
    return write_summary(result, report)


def evaluate_sparse_neighbourhoods(
    spark: SparkSession,
    train: Source,
    test: Source,
    report: str,
    ks: Sequence[int] = (100, LARGE_K),
) -> DataFrame:
    """Report the test error when predictions exclude neighbour ratings with zero deviation."""
    test_df = _read_valid_ratings(spark, test)
    vectors, stats = compute_vectors_and_stats(
        _read_valid_ratings(spark, train), test_df
    )
    return write_summary(
        errors_by_k(vectors, test_df, ks, sparse_rules=True, census=stats), report
    )


def evaluate_delivery(
    spark: SparkSession,
    files: str,
    lines: str,
    output: str,
    report: str,
    k: int = LARGE_K,
) -> DataFrame:
    """Parse raw training and test files and report the test error of a sparse neighbour model.

    Invalid lines are quarantined under ``output``. Training ratings are deduplicated by user and
    movie, keeping the last line delivered.
    """
    parsed = parse_delivery(spark, files, lines)
    test_df = filter_by_role(parsed, "test")
    (vectors, stats), _ = run_concurrently(
        spark,
        lambda: compute_vectors_and_stats(
            filter_by_role(parsed, "train"), test_df, recency=ImportedRatings.KEYS
        ),
        lambda: quarantine_bad_lines(parsed, output),
    )
    result = errors_by_k(vectors, test_df, [k], sparse_rules=True, census=stats).select(
        "k",
        vectors.agg(count("*")).scalar().alias("n_train"),
        "n_test",
        expr(f"{stats.n_users + stats.n_unseen}L AS n_users"),
        "mae",
    )
    return write_summary(result, report)
