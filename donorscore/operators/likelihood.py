"""How likely a household is to have an open planned gift, learned from its other score components."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET = "planned_gift_points"


def planned_gift_likelihood(components: DataFrame) -> DataFrame:
    """``(account_id, likelihood)`` by a logistic regression on all components but the planned gift's own.

    Components take few values, so the model is fitted on their combinations, weighted by how many
    households share each. That gives the same weights as fitting on every household.
    """
    inputs = [name for name in components.columns if name not in ("account_id", TARGET)]
    assemble = VectorAssembler(inputCols=inputs, outputCol="features")
    counted = components.groupBy(*inputs, (F.col(TARGET) > 0).cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("households"))
    if counted.isEmpty():
        return components.select("account_id", F.lit(0.0).alias("likelihood"))
    regression = LogisticRegression(weightCol="households", regParam=0.0, maxIter=500, tol=1e-10)
    model = regression.fit(assemble.transform(counted))
    scored = model.transform(assemble.transform(components))
    # With no planned gift at all, the model knows a single class.
    return scored.select("account_id", F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0)).alias("likelihood"))
