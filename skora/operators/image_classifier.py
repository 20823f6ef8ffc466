"""A classifier for small images: the mean colours of a grid of fields, and a
linear softmax head over them. The fitted model is an ordinary pipeline model
that can be saved and loaded."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skora.operators.models import fit_linear_head, vectorize

CELLS = 8


def fit_image_classifier(grids: DataFrame, label_col: str = "target", max_iter: int = 50) -> PipelineModel:
    """Fit on rows of :func:`skora.operators.images.colour_grid`. Only classes
    that these rows hold can be predicted."""
    rows = grids.where(F.col("grid").isNotNull() & F.col(label_col).isNotNull())
    classes = StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    head = fit_linear_head(classes.transform(rows), "label", "grid", max_iter, num_classes=len(classes.labels))
    return PipelineModel([head, IndexToString(inputCol="prediction", outputCol="_class", labels=classes.labels)])


def classify(model: PipelineModel, grids: DataFrame) -> DataFrame:
    """Add ``pred`` and ``confidence``, the probability of that class; both are
    null where ``grid`` is. The grid is dropped."""
    known = F.col("grid").isNotNull()
    blank = F.array_repeat(F.lit(0.0).cast("float"), 3 * CELLS * CELLS)
    scored = model.transform(vectorize(grids.withColumn("_grid", F.coalesce("grid", blank)), "_grid"))
    keep = [c for c in grids.columns if c != "grid"]
    return scored.select(*keep, F.when(known, F.col("_class").cast("int")).alias("pred"),
                         F.when(known, F.array_max(vector_to_array("probability"))).alias("confidence"))
