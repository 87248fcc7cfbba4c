"""Jobs that recommend movies to the owners of personal rating sheets and write the results as JSON.

``sheets`` is either a Parquet table of multiple sheets or CSV files with one sheet each. CSV owners
are assigned sequential user ids in file path order, starting at ``owner``, which defaults to the
maximum user id in the ratings plus one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tastekin.functions.ratings import Damping
from tastekin.jobs.imports import parse_delivery, parse_uploads, quarantine_bad_lines
from tastekin.operators.baseline_evaluation import MIDPOINTS, SLOPES, damping_errors
from tastekin.operators.cleaning import filter_valid_ratings
from tastekin.operators.sheet_recommendations import (
    SHEET_NEIGHBOURHOOD_SIZES,
    recommend_with_baseline,
    recommend_with_neighbours,
    build_upload_responses,
    count_upload_lines,
)
from tastekin.operators.shortlists import DEFAULT_TOP_N
from tastekin.sources.inputs import (
    InputError,
    Source,
    read_ratings,
    read_sheet_lines,
    read_sheets,
)
from tastekin.sources.reports import write_report, write_summary
from tastekin.stores.imports import ImportedSheets


def _resolve_first_owner_id(ratings_df: DataFrame, owner: int | None) -> Column | int:
    return (
        ratings_df.selectExpr("coalesce(max(user_id), 0) + 1").scalar()
        if owner is None
        else owner
    )


def _read_inputs(
    spark: SparkSession, ratings: Source, sheets: Source, owner: int | None
) -> tuple[DataFrame, DataFrame]:
    ratings_df = read_ratings(spark, ratings)
    return ratings_df, read_sheets(
        spark, sheets, _resolve_first_owner_id(ratings_df, owner)
    )


def _build_damping(**overrides: float | None) -> Damping:
    return Damping(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def recommend_by_baseline(
    spark: SparkSession,
    ratings: Source,
    sheets: Source,
    report: str,
    owner: int | None = None,
    n: int = DEFAULT_TOP_N,
    damped: bool = False,
    slope: float | None = None,
    midpoint: int | None = None,
) -> DataFrame:
    """Recommend movies using the deviation baseline, optionally damping those with few ratings.

    Passing ``slope`` or ``midpoint`` also enables damping.
    """
    is_damped = damped or (slope, midpoint) != (None, None)
    damping = _build_damping(slope=slope, midpoint=midpoint) if is_damped else None
    return write_report(
        recommend_with_baseline(
            *_read_inputs(spark, ratings, sheets, owner), n, damping
        ),
        report,
    )


def tune_and_recommend(
    spark: SparkSession,
    train: Source,
    test: Source,
    ratings: Source,
    sheets: Source,
    report: str,
    owner: int | None = None,
    n: int = DEFAULT_TOP_N,
    slope: float | None = None,
    midpoint: int | None = None,
) -> DataFrame:
    """Tune popularity damping on held-out ratings, then recommend with the best parameters.

    Under ``report``, writes the error for each parameter combination to ``damping``, with the best
    one flagged, and the recommendations to ``lists``. Passing ``slope`` or ``midpoint`` fixes that
    parameter in the grid search. Falls back to the default damping if there is no test data.
    """
    slopes = SLOPES if slope is None else [float(slope)]
    midpoints = MIDPOINTS if midpoint is None else [midpoint]
    splits = (
        filter_valid_ratings(read_ratings(spark, source)) for source in (train, test)
    )
    trials = write_summary(
        damping_errors(*splits, slopes, midpoints), f"{report}/damping"
    )
    slope, midpoint, best_mae, _ = trials.filter("is_best").first() or (
        slope,
        midpoint,
        None,
        False,
    )
    damping = _build_damping(slope=slope, midpoint=midpoint)
    recommendations = recommend_with_baseline(
        *_read_inputs(spark, ratings, sheets, owner), n, damping
    ).withColumns(
        {
            "slope": lit(damping.slope).cast("double"),
            "midpoint": lit(damping.midpoint),
            "tuning_mae": lit(best_mae).cast("double"),
        }
    )
    return write_report(recommendations, f"{report}/lists")


def recommend_from_uploads(
    spark: SparkSession,
    files: str,
    lines: str,
    uploads: Source,
    report: str,
    owner: int | None = None,
    n: int = DEFAULT_TOP_N,
    strict: bool = False,
) -> DataFrame:
    """Recommend movies for each uploaded sheet from raw rating files, or report why there are none.

    ``uploads`` is a Parquet table of sheet lines or a directory of sheets. Under ``report``, writes
    a ``quarantine`` table of invalid lines and ``line_counts`` for both ``ratings`` and ``sheets``,
    then writes ``answers``. If ``strict`` is set, any invalid line fails the job before ``answers``
    is written.
    """
    parsed_ratings = parse_delivery(spark, files, lines)
    valid_ratings = parsed_ratings.filter("status = 'ok'")
    sheets = parse_uploads(
        read_sheet_lines(spark, uploads, _resolve_first_owner_id(valid_ratings, owner))
    )
    rejected = sheets.filter("status = 'rejected'")
    quarantine_bad_lines(parsed_ratings, f"{report}/ratings")
    ImportedSheets(spark, f"{report}/sheets").quarantine.add_missing(
        rejected, ImportedSheets.KEYS
    )
    counts_by_file = parsed_ratings.groupBy("file_id").agg(
        expr("count_if(status = 'ok') AS n_accepted"),
        expr("count_if(status != 'ok') AS n_rejected"),
    )
    counts_by_file = write_report(counts_by_file, f"{report}/ratings/line_counts")
    counts_by_sheet = write_report(
        count_upload_lines(sheets), f"{report}/sheets/line_counts"
    )
    n_bad_ratings = counts_by_file.agg(F.sum("n_rejected")).first()[0] or 0
    if strict and (n_bad_ratings or not rejected.isEmpty()):
        raise InputError(
            f"{n_bad_ratings} rating lines and {rejected.count()} sheet lines are bad"
        )
    responses = build_upload_responses(valid_ratings, sheets, counts_by_sheet, n)
    responses = responses.selectExpr("*", f"{n_bad_ratings}L AS n_bad_rating_lines")
    return write_report(responses, f"{report}/answers")


def recommend_by_neighbours(
    spark: SparkSession,
    ratings: Source,
    sheets: Source,
    report: str,
    owner: int | None = None,
    n: int = DEFAULT_TOP_N,
    ks: Sequence[int] = SHEET_NEIGHBOURHOOD_SIZES,
) -> DataFrame:
    """Recommend movies using each owner's nearest neighbours, one list per neighbourhood size."""
    return write_report(
        recommend_with_neighbours(*_read_inputs(spark, ratings, sheets, owner), ks, n),
        report,
    )
