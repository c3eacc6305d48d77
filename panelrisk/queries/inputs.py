"""Input table readers and the base DataFrames shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelrisk.functions.scores import is_probability
from panelrisk.models import trees
from panelrisk.models.blocks import TrainingSet
from panelrisk.models.explanation import FeatureCatalog
from panelrisk.operators.folds import assign_folds
from panelrisk.plans import directory, enrollment, features, finance, labels
from panelrisk.plans.study import LABEL, MATRIX_KEYS, STUDY
from panelrisk.sources.tables import read_table
from panelrisk.storage import materialize


@dataclass(frozen=True)
class Inputs:
    """Query inputs from ``data_dir``. Each call rebuilds its plan; queries share no cache."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def filings(self) -> DataFrame:
        return self.table("finance_filings")

    def typed_filings(self) -> DataFrame:
        return finance.parse_amounts(self.filings())

    def model_ready(self) -> DataFrame:
        return finance.model_ready(self.typed_filings())

    def labeled(self) -> DataFrame:
        return directory.label_filings(self.model_ready(), self.register())

    def headcounts(self) -> DataFrame:
        return self.table("enrollment_counts")

    def enrollment(self) -> DataFrame:
        return enrollment.build_wide_panel(self.headcounts())

    def register(self) -> DataFrame:
        return self.table("directory_current")

    def prior_register(self) -> DataFrame:
        return self.table("directory_prior")

    def editions(self) -> DataFrame:
        return self.table("directory_editions")

    def merged_register(self) -> DataFrame:
        return directory.merge_editions(self.register(), self.prior_register())

    def history(self, as_of_years: Sequence[int] = ()) -> DataFrame:
        return labels.history(self.filings(), self.register(), as_of_years)

    def members(self, as_of_years: Sequence[int]) -> DataFrame:
        return labels.build_cohort_members(self.history(as_of_years))

    def matrix(self, as_of_years: Sequence[int]) -> DataFrame:
        members = self.members(as_of_years)
        return features.build_feature_matrix(
            members, self.model_ready(), self.enrollment(), as_of_years
        )

    def members_in_folds(self) -> DataFrame:
        members = self.members(STUDY.training_years).select(*MATRIX_KEYS, LABEL)
        return assign_folds(materialize(members), "unitid")

    def training_set(self) -> TrainingSet:
        """Materialize the training matrix. Folds are assigned before features widen the rows."""
        panels = self.model_ready(), self.enrollment()
        matrix = features.build_feature_matrix(
            self.members_in_folds(), *panels, STUDY.training_years, [LABEL, "fold"]
        )
        return TrainingSet(materialize(matrix), MATRIX_KEYS, features.FEATURES, LABEL)

    def usable_ratings(self) -> DataFrame:
        """Return the external ratings whose score is a valid probability."""
        return self.table("outside_ratings").filter(is_probability("score"))

    def rated_cases(self) -> DataFrame:
        """Return the valid ratings that have a known outcome."""
        return self.usable_ratings().filter("outcome IS NOT NULL")

    def supplied_model(self) -> trees.Ensemble:
        return trees.from_nodes(self.table("model_nodes"), features.FEATURES)

    def catalog(self) -> FeatureCatalog:
        return FeatureCatalog.from_table(
            self.table("feature_catalog"), features.FEATURES
        )
