"""A model store: catalog paths mapped to model directories.

Catalog paths look like ``store://models/forest/rf-2025-03``. The store
keeps each model as a Spark ML directory at ``{root}/models/forest/rf-2025-03``,
written with the ML writer and read back with ``load_model``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from cellarml.operators.catalog import CatalogModel
from cellarml.operators.models import FeatureModel, load_model, save_model

SCHEME = "store://"


def normalise(path: str) -> str:
    """A catalog path without one trailing '/'."""
    return path[:-1] if path.endswith("/") else path


def location(root: str, path: str) -> str:
    p = normalise(path)
    if p.startswith(SCHEME):
        p = p[len(SCHEME):]
    return f"{root.rstrip('/')}/{p.lstrip('/')}"


# Each save or load is a small Spark job; a few run at once from separate threads.
PARALLEL_JOBS = 8


def publish(catalog: list[CatalogModel], root: str, overwrite: bool = False) -> dict[int, str]:
    """Save every buildable catalog model at its store location; returns model_id -> directory."""
    todo = [(c.model_id, c.model, location(root, c.path)) for c in catalog if c.model is not None]
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        list(pool.map(lambda t: save_model(t[1], t[2], overwrite=overwrite), todo))
    return {mid: where for mid, _, where in todo}


def load_many(spark: SparkSession, locations: dict[int, tuple[str, str | None]]) -> dict[int, FeatureModel]:
    """Load each model once: model_id -> (directory, requested family or None)."""
    items = sorted(locations.items())
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        models = list(pool.map(lambda kv: load_model(spark, kv[1][0], kv[1][1]), items))
    return {mid: m for (mid, _), m in zip(items, models)}
