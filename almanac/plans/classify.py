"""Classification jobs: exact-size splits, nearest-neighbour labelling and
kernel support-vector classifiers with their holdout accuracy."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.knn import nearest_neighbour
from almanac.operators.splits import head_split, holdout_split, stratified_split
from almanac.operators.svm import FourierMap, KernelSVM, fit_kernel_svm
from almanac.sources.specimen_lines import MEASUREMENTS, load_specimens, parse_cells
from almanac.sources.tables import read_table
from almanac.storage import materialize, table_path, write_table


def distinct_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Specimens with repeated rows counted once (rows sharing an id are copies)."""
    return read_table(spark, root, "specimens").dropDuplicates(["specimen_id"])


def measured(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for m in MEASUREMENTS:
        cond = cond & F.col(m).isNotNull()
    return df.where(cond)


def specimen_holdout_split(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A quarter of the distinct specimens (rounded up) to test, chosen by the seed."""
    return holdout_split(distinct_specimens(spark, root), "specimen_id", seed).select(
        "specimen_id", "is_test")


def specimen_stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    labelled = distinct_specimens(spark, root).where(F.col("variety").isNotNull())
    return stratified_split(labelled, "specimen_id", "variety", seed).select(
        "specimen_id", "variety", "is_test")


def label_unlabelled(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    s = measured(distinct_specimens(spark, root))
    queries = s.where(F.col("variety").isNull())
    cands = s.where(F.col("variety").isNotNull())
    nn = nearest_neighbour(queries, cands, "specimen_id", MEASUREMENTS, "variety", exact=exact)
    return nn.select("specimen_id", "nearest_id", "distance",
                     F.col("variety").alias("predicted_variety"))


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each unlabelled specimen takes the variety of its exact nearest labelled one."""
    return label_unlabelled(spark, root, exact=True)


def approx_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    """Like knn_classify, but stops at the first grid level holding any candidate."""
    return label_unlabelled(spark, root, exact=False)


def _accuracy(df: DataFrame, truth: str, pred: str) -> DataFrame:
    test = F.col("is_test")
    return (df.agg(F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
                   F.count_if(test & (F.col(truth) == F.col(pred))).alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"),
                                                 F.col("n_test").cast("double"))))


def specimen_knn_holdout(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Holdout accuracy of 1-nearest-neighbour on the labelled specimens."""
    s = measured(distinct_specimens(spark, root).where(F.col("variety").isNotNull()))
    split = holdout_split(s, "specimen_id", seed)
    test, train = split.where("is_test"), split.where("NOT is_test")
    nn = nearest_neighbour(test, train, "specimen_id", MEASUREMENTS, "variety")
    scored = split.join(nn.select("specimen_id", F.col("variety").alias("predicted")).hint("merge"),
                        "specimen_id", "left")
    return _accuracy(scored, "variety", "predicted")


def save_svm(spark: SparkSession, model: KernelSVM, path: str) -> None:
    """Write the model as a small table, with its feature and class names in order."""
    rows = [("offsets", 0, 0, None, model.fmap.offsets.tolist(), 0.0)]
    rows += [("weights", k, 0, None, w.tolist(), 0.0) for k, w in enumerate(model.fmap.weights)]
    rows += [("pair", a, b, None, [float(v) for v in coef], icpt) for a, b, coef, icpt in model.pairs]
    rows += [("feature", i, 0, name, [], 0.0) for i, name in enumerate(model.cols)]
    rows += [("class", i, 0, str(name), [], 0.0) for i, name in enumerate(model.classes)]
    write_table(spark.createDataFrame(
        rows, "kind string, a int, b int, name string, values array<double>, intercept double"), path)


def load_svm(spark: SparkSession, path: str) -> KernelSVM:
    """The model that save_svm wrote; its classes are text."""
    parts: dict[str, list] = {"pair": []}
    for row in spark.read.parquet(path).orderBy("kind", "a", "b").collect():
        parts.setdefault(row["kind"], []).append(row)
    fmap = FourierMap(np.array([r["values"] for r in parts["weights"]]), np.array(parts["offsets"][0]["values"]))
    return KernelSVM([r["name"] for r in parts["class"]], fmap, [r["name"] for r in parts["feature"]],
                     [(r["a"], r["b"], np.array(r["values"]), r["intercept"]) for r in parts["pair"]])


def specimen_svm_job(spark: SparkSession, root: str, seed: int = 42,
                     n_features: int = 128) -> DataFrame:
    """Uploaded CSVs -> typed rows (rejected lines quarantined) -> stratified 70/30
    split -> kernel SVM (model table written) -> accuracy."""
    rows = measured(load_specimens(spark, root)).where(
        F.col("variety").isNotNull() & (F.col("variety") != ""))
    rows = rows.withColumn("row_id", F.concat_ws(":", "file_name", F.col("line_no").cast("string")))
    split = stratified_split(rows, "row_id", "variety", seed, Fraction(3, 10))
    split = materialize(split)
    model = fit_kernel_svm(split.where("NOT is_test"), MEASUREMENTS, "variety",
                           n_features=n_features, seed=seed)
    save_svm(spark, model, table_path(spark, "models", "specimen_svm"))
    out = _accuracy(model.transform(split), "variety", "prediction")
    return out


def quadrant_svm_job(spark: SparkSession, root: str, seed: int = 42,
                     n_features: int = 512) -> DataFrame:
    """Training accuracy of the kernel SVM on two-feature exclusive-or points."""
    pts = read_table(spark, root, "quadrant_points").where(
        F.col("x1").isNotNull() & F.col("x2").isNotNull() & F.col("label").isNotNull())
    model = fit_kernel_svm(pts, ["x1", "x2"], "label", n_features=n_features, seed=seed)
    scored = model.transform(pts)
    return (scored.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"),
                                                 F.col("n_rows").cast("double"))))


def usable_parsed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines with exactly five cells: four numbers then a text label."""
    c = F.col("cells")
    ok = (F.size(c) == 5) & F.forall(F.slice(c, 1, 4), lambda x: x["num"].isNotNull()) \
        & F.try_element_at(c, F.lit(5))["text"].isNotNull()
    return parsed.withColumn("usable", F.coalesce(ok, F.lit(False)))


def parsed_lines_svm_job(spark: SparkSession, root: str, seed: int = 0,
                         n_features: int = 128) -> DataFrame:
    """Parse raw lines, shuffle by seed, train on the first two thirds, score the rest."""
    parsed = usable_parsed_rows(parse_cells(read_table(spark, root, "specimen_lines")))
    write_table(parsed.agg(F.count_if(~F.col("usable")).alias("rows_left_out")),
                table_path(spark, "reports", "parsed_lines_left_out"))
    c = F.col("cells")
    rows = parsed.where("usable").select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("row_id"),
        *[c[i]["num"].alias(m) for i, m in enumerate(MEASUREMENTS)],
        c[4]["text"].alias("variety"))
    split = materialize(head_split(rows, "row_id", seed, Fraction(2, 3)))
    model = fit_kernel_svm(split.where("NOT is_test"), MEASUREMENTS, "variety",
                           n_features=n_features, seed=seed)
    return _accuracy(model.transform(split), "variety", "prediction")


KNN_CLASSIFY_SQL = """
WITH s AS (SELECT DISTINCT * FROM specimens WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
             AND petal_length IS NOT NULL AND petal_width IS NOT NULL),
q AS (SELECT * FROM s WHERE variety IS NULL),
c AS (SELECT * FROM s WHERE variety IS NOT NULL),
pairs AS (
  SELECT q.specimen_id, c.specimen_id AS nearest_id, c.variety AS predicted_variety,
         sqrt((q.sepal_length - c.sepal_length) * (q.sepal_length - c.sepal_length)
            + (q.sepal_width - c.sepal_width) * (q.sepal_width - c.sepal_width)
            + (q.petal_length - c.petal_length) * (q.petal_length - c.petal_length)
            + (q.petal_width - c.petal_width) * (q.petal_width - c.petal_width)) AS distance
  FROM q CROSS JOIN c
)
SELECT specimen_id, nearest_id, distance, predicted_variety FROM (
  SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY distance, nearest_id) AS r FROM pairs
) WHERE r = 1
"""
