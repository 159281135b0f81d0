"""Persist fitted models together with their evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from trackloom.sources.datasets import Commits, WriteMode

logger = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)


@dataclass(frozen=True)
class ModelStore:
    """Versioned storage for one model. A new version becomes visible only once it is fully written and committed."""

    spark: SparkSession
    path: str

    def save(self, model: MLWritable, quality: DataFrame) -> None:
        """Save a model with its single-row DataFrame of evaluation metrics."""
        commit_log = Commits(self.spark, self.path)
        folder = commit_log.new_folder()
        model.save(f"{folder}/model")
        quality.write.parquet(f"{folder}/quality")
        commit_log.commit(folder, WriteMode.REPLACE)
        if logger.isEnabledFor(logging.INFO):
            logger.info("Saved a model in %s: %s", folder, self.quality())

    def load(self, model_class: type[Model]) -> Model:
        return model_class.load(f"{self._current()}/model")

    def quality(self) -> dict[str, float | None]:
        return self.spark.read.parquet(f"{self._current()}/quality").first().asDict()

    def _current(self) -> str:
        folders = Commits(self.spark, self.path).current_folders()
        if not folders:
            raise FileNotFoundError(f"no model has been saved in {self.path}")
        return folders[-1]
