"""Import named models from a table of trees, or save and load them through a registry on shared storage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabrank.functions.trips import TRIP_FEATURES
from cabrank.operators.ensemble import Ensemble, Tree
from cabrank.session import MODEL_TREE_LIMIT
from cabrank.sources.files import VersionedDocument, Folder
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.schemas import MODEL_TREES

TIP_CLASSIFIER = "tip_classifier"


class UnknownModelError(LookupError):
    """No model has the requested name."""


def models_from_trees(
    trees: DataFrame, features: Sequence[str] = TRIP_FEATURES
) -> dict[str, Ensemble]:
    """Build one ensemble per model name from a DataFrame with one row per tree."""
    max_trees = MODEL_TREE_LIMIT.of(trees.sparkSession)
    rows = (
        trees.select(*MODEL_TREES).orderBy("model_name", "tree_no").take(max_trees + 1)
    )
    if len(rows) > max_trees:
        raise ValueError(
            f"more than {max_trees} trees; name the wanted models or raise {MODEL_TREE_LIMIT.key}"
        )
    return {
        name: Ensemble(
            tuple(features), tuple(Tree(*map(tuple, row[2:])) for row in model_rows)
        )
        for name, model_rows in groupby(rows, key=lambda row: row.model_name)
    }


def read_models(
    spark: SparkSession, data_dir: InputSource, *names: str
) -> dict[str, Ensemble]:
    """Read the named models from the ``model_trees`` input, or all models if no names are given."""
    trees = read_input(spark, data_dir, "model_trees")
    return models_from_trees(
        trees.filter(col("model_name").isin(*names)) if names else trees
    )


def read_model(
    spark: SparkSession,
    data_dir: InputSource,
    name: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> Ensemble:
    """Read a model from the registry in ``models_dir`` if given, otherwise from the ``model_trees`` input."""
    if models_dir:
        return ModelRegistry(spark, models_dir).load(name)
    models = read_models(spark, data_dir, name)
    if name not in models:
        raise UnknownModelError(f"{data_dir} has no model named {name!r}")
    return models[name]


class ModelRegistry:
    """A directory of saved models that any session can open. Saving under an existing name adds a version."""

    _PREFIX = "name="

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _document(self, name: str) -> VersionedDocument:
        return VersionedDocument(
            self.spark, f"{self.path}/{self._PREFIX}{quote(name, safe='')}"
        )

    def _version(self, name: str) -> int:
        if version := self._document(name).version():
            return version
        raise UnknownModelError(
            f"no model named {name!r}; {self.path} has {self.names()}"
        )

    def names(self) -> list[str]:
        folders = Folder(self.spark, self.path).names()
        names = (unquote(folder.removeprefix(self._PREFIX)) for folder in folders)
        return sorted(name for name in names if self._document(name).version())

    def location(self, name: str) -> str:
        """Return the file path of a model's current version."""
        return self._document(name).location(self._version(name))

    def save(self, name: str, model: Ensemble) -> None:
        payload = {
            "features": model.features,
            "trees": model.trees,
            "preparation": model.preparation,
        }
        self._document(name).write(payload)

    def load(self, name: str, version: int | None = None) -> Ensemble:
        payload = self._document(name).read(version or self._version(name))
        trees = tuple(
            Tree(*map(tuple, tree_fields)) for tree_fields in payload["trees"]
        )
        return Ensemble(tuple(payload["features"]), trees, payload["preparation"])

    def load_all(self) -> dict[str, Ensemble]:
        return {name: self.load(name) for name in self.names()}
