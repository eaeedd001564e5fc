"""Save and load fitted classifiers, so that later batches are scored by the same model without retraining."""

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from cardlens.llm import shared_files
from cardlens.storage.files import Location

MODEL_FILE = "model.npz"

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a `LanguageModel` or `ToxicityModel` to a new folder as plain arrays, with no pickled code."""
    if Location(spark, folder).names():
        raise FileExistsError(folder)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **vars(model))
    shared_files.write_atomically(
        shared_files.qualified(spark, folder), MODEL_FILE, buffer.getvalue()
    )


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load a `model_class` instance written by `save_model`. Raise `ValueError` for a model of another class."""
    with shared_files.open_random_access(
        shared_files.qualified(spark, folder), MODEL_FILE
    ) as file:
        arrays = np.load(io.BytesIO(file.read()))
    field_types = {field.name: field.type for field in fields(model_class)}
    if field_types.keys() != set(arrays.files):
        raise ValueError(f"The folder {folder} holds no {model_class.__name__}.")
    return model_class(
        **{
            name: array if field_types[name] is np.ndarray else array.tolist()
            for name, array in arrays.items()
        }
    )
