"""Train and save linear models on historical data, then use them to score later rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from hoofprint.functions.sql import Expr, columns, literal, aliased_columns
from hoofprint.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

RIDGE_PENALTY = 1e-3
CONVERGENCE_TOLERANCE = 1e-4

Bounds = Mapping[str, tuple[float, float]]


def null_outside_bounds(value: Expr, bounds: tuple[float, float]) -> Expr:
    """Build a SQL expression that replaces out-of-range values with null. Bounds are inclusive and may be infinite."""
    lower, upper = (f"double('{bound}')" for bound in bounds)
    return f"if({value} >= {lower} AND {value} <= {upper}, {value}, NULL)"


@dataclass(frozen=True)
class LinearModel:
    """A generalised linear model whose label and features are SQL expressions over the input rows.

    Features should be centred, because missing values are imputed as 0. `plausible` holds valid ranges for selected
    columns and the `label`; out-of-range values are treated as missing and reported. Columns in `categories` are
    one-hot encoded, and unseen categories have no effect. Fitting takes a few passes over the data, and Spark
    raises an error if there are more than 4,096 features after encoding.
    """

    family: str
    label: Expr
    features: Mapping[str, Expr]
    plausible: Bounds
    categories: Sequence[str] = ()

    def bounded(self, bounds: Bounds | None) -> "LinearModel":
        """Return a copy of this model with the given column or label bounds overridden."""
        overrides = bounds or {}
        return replace(
            self,
            plausible={
                name: overrides.get(name, default)
                for name, default in self.plausible.items()
            },
        )

    def examples(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Compute the label and features, listing the names of out-of-range columns in `implausible`.

        `passthrough_columns` keep their original values.
        """
        bounded_exprs = {
            name: null_outside_bounds(name, bounds)
            for name, bounds in self.plausible.items()
        }
        violations = ", ".join(
            f"if({name} <=> {expr}, NULL, {literal(name)})"
            for name, expr in bounded_exprs.items()
        )
        features = {
            name: f"nvl(double({expr}), 0)" for name, expr in self.features.items()
        }
        # Add a prefix because Spark ML rejects null and empty strings as category names.
        categories = {
            name: f"concat('=', nvl(string({name}), ''))" for name in self.categories
        }
        return (
            df.withColumns(
                columns(
                    label=f"double({self.label})",
                    kept=f"struct({', '.join(passthrough_columns)})",
                )
            )
            .withColumns(
                columns(
                    implausible=f"array_compact(array({violations}))", **bounded_exprs
                )
            )
            .select(
                "kept.*",
                "race_date",
                "implausible",
                "label",
                *aliased_columns(**categories, **features),
            )
        )

    def fit(self, examples_df: DataFrame, path: str) -> None:
        """Train on the labelled examples and save the model to `path`."""
        stages, input_columns = [], list(self.features)
        for name in self.categories:
            stages.append(
                StringIndexer(
                    inputCol=name, outputCol=f"{name}_number", handleInvalid="keep"
                )
            )
            stages.append(
                OneHotEncoder(inputCol=f"{name}_number", outputCol=f"{name}_effect")
            )
            input_columns.append(f"{name}_effect")
        stages.append(VectorAssembler(inputCols=input_columns, outputCol="features"))
        stages.append(
            GeneralizedLinearRegression(
                family=self.family, regParam=RIDGE_PENALTY, tol=CONVERGENCE_TOLERANCE
            )
        )
        train_df = examples_df.filter("label IS NOT NULL").unionByName(
            self._prior(examples_df), allowMissingColumns=True
        )
        Pipeline(stages=stages).fit(train_df).save(path)

    def predictions(
        self,
        df: DataFrame,
        passthrough_columns: Sequence[str],
        cutoff_date: date,
        path: str,
    ) -> DataFrame:
        """Train on rows before `cutoff_date`, then reload the saved model to add a `prediction` to the rest.

        Any rows with out-of-range values are reported in `<path>/implausible`.
        """
        examples_df, metrics = materialize_with_metrics(
            materialize,
            self.examples(df, passthrough_columns),
            odd="count_if(size(implausible) > 0)",
        )
        self.fit(examples_df.filter(f"race_date < {literal(cutoff_date)}"), path)
        if metrics["odd"]:
            examples_df.filter("size(implausible) > 0").select(
                *passthrough_columns, "implausible"
            ).write.parquet(f"{path}/implausible")
            log.warning(
                "%d rows have implausible values, which count as missing; see %s.",
                metrics["odd"],
                path,
            )
        return score(
            examples_df.filter(f"race_date >= {literal(cutoff_date)}"), path
        ).select(*passthrough_columns, "prediction")

    def _prior(self, examples_df: DataFrame) -> DataFrame:
        """Return two pseudo-observations with all-zero features, so the fit is defined on empty or constant data."""
        labels = "0D, 1D" if self.family == "binomial" else "-0.01D, 0.01D"
        default_exprs = [
            *(f"0D AS {name}" for name in self.features),
            *(f"'=' AS {name}" for name in self.categories),
        ]
        return examples_df.sparkSession.sql(
            f"SELECT explode(array({labels})) AS label, {', '.join(default_exprs)}"
        )


def score(examples_df: DataFrame, path: str) -> DataFrame:
    """Add a `prediction` column using the model saved at `path`."""
    return PipelineModel.load(path).transform(examples_df)
