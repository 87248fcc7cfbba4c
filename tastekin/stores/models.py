"""Save and load fitted models. A model is a dataclass whose fields are all DataFrames."""

import uuid
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import SparkSession

from tastekin.sources.filesystem import Folder


def save_model[Model](spark: SparkSession, model: Model, path: str) -> Model:
    """Atomically save a model to a new ``path``, one Parquet table per field, and reload it."""
    target_dir = Folder(spark, path)
    if target_dir.exists():
        raise FileExistsError(path)
    staging_dir = Folder(spark, f"{target_dir.path}-staged-{uuid.uuid4().hex}")
    for field in fields(model):
        getattr(model, field.name).write.parquet(f"{staging_dir.path}/{field.name}")
    staging_dir.rename(target_dir)
    return load_model(spark, type(model), path)


def load_model[Model](spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model of the given class saved by :func:`save_model`."""
    return model_cls(
        *(spark.read.parquet(f"{path}/{field.name}") for field in fields(model_cls))
    )


def load_or_fit[Model](
    spark: SparkSession, model_cls: type[Model], path: str, fit: Callable[[], Model]
) -> Model:
    """Load the model at ``path``, fitting and saving it first if it does not exist."""
    if Folder(spark, path).exists():
        return load_model(spark, model_cls, path)
    return save_model(spark, fit(), path)
