"""MLlib random forest subclasses that avoid creating a Python wrapper for every tree.

To discover a model's params, PySpark reads all its attributes except plain properties. ``trees`` is a cached
property, so each fit or load wraps every tree at a cost of 100 JVM calls each: five seconds for 600 trees. These
subclasses avoid that overhead and produce the same results and saved files as the built-in model. They rely on
private hooks in PySpark 4.1, to which the package is pinned.
"""

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.util import JavaMLReader
from pyspark.sql import Column, DataFrame


class ForestModel(RandomForestRegressionModel):
    """A fitted forest that creates its Python tree wrappers lazily."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The trees of the forest."""
        return super().trees

    def prediction(self, df: DataFrame, features_col: str) -> Column:
        """Return the prediction that ``transform`` would add to ``df`` as a column expression.

        ``transform`` broadcasts the model, which is slow. Unlike chained transforms, these calls can run concurrently.
        """
        scored_df = self.transform(
            df.select(features_col), {self.featuresCol: features_col}
        )
        expression = (
            scored_df._jdf.queryExecution().analyzed().projectList().last().child()
        )
        return Column(
            df.sparkSession._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(
                expression
            )
        )

    @classmethod
    def read(cls) -> JavaMLReader:
        """Return the reader used by ``load``."""
        return _ForestReader(cls)

    @classmethod
    def _from_java(cls, java_stage) -> "ForestModel":
        model = cls(java_stage)
        model._transfer_params_from_java()
        return model


class ForestLearner(RandomForestRegressor):
    """A ``RandomForestRegressor`` whose ``fit`` returns a ``ForestModel``."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


class _ForestReader(JavaMLReader):
    @classmethod
    def _java_loader_class(cls, clazz) -> str:
        return super()._java_loader_class(RandomForestRegressionModel)
