"""Kernel support-vector classification at cluster scale.

An RBF-kernel SVM needs the full kernel matrix, which does not distribute.
Random Fourier features (Rahimi and Recht, 2007) map each row to D features
whose inner products approximate the RBF kernel exp(-gamma * |x - y|^2); a
linear SVM (MLlib LinearSVC) on those features then approximates the kernel
SVM. The map is a fixed D x d matrix drawn once from a seed and applied as
plain column expressions, so it runs inside whole-stage code generation.

The SVC objective  C * sum(hinge) + |w|^2 / 2  equals LinearSVC's
mean(hinge) + regParam * |w|^2 / 2  with regParam = 1 / (C * n).
More than two classes are handled one-vs-one: one binary model per pair of
classes, and each row takes the class with the most votes (ties go to the
class that sorts first). Pair models are fitted concurrently.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.storage import materialize


TASK_VALUES = 25_600_000   # features of a task's rows, about 200 MB


@dataclass
class FourierMap:
    weights: np.ndarray   # (D, d)
    offsets: np.ndarray   # (D,)

    def columns(self, cols: list[str]) -> Column:
        """The D features as one array: sqrt(2/D) * cos(w_k . x + b_k).

        Written as a higher-order function over literal weight arrays, so the
        expression stays small whatever D is.
        """
        scale = math.sqrt(2.0 / len(self.offsets))
        offsets = F.array(*[F.lit(float(v)) for v in self.offsets])
        weights = [F.array(*[F.lit(float(v)) for v in self.weights[:, j]]) for j in range(len(cols))]

        def feature(b, k):
            arg = b
            for j, c in enumerate(cols):
                arg = arg + F.get(weights[j], k) * F.col(c)
            return F.lit(scale) * F.cos(arg)
        return F.transform(offsets, feature)


def pooled_variance(df: DataFrame, cols: list[str]) -> float:
    """Population variance of all feature values pooled together."""
    aggs = []
    for c in cols:
        aggs += [F.sum(c).alias(f"s_{c}"), F.sum(F.col(c) * F.col(c)).alias(f"q_{c}"),
                 F.count(c).alias(f"n_{c}")]
    r = df.agg(*aggs).collect()[0]
    n = sum(r[f"n_{c}"] for c in cols)
    s = sum(r[f"s_{c}"] or 0.0 for c in cols)
    q = sum(r[f"q_{c}"] or 0.0 for c in cols)
    if n == 0:
        return 0.0
    mean = s / n
    return max(q / n - mean * mean, 0.0)


def fourier_map(gamma: float, d: int, n_features: int, seed: int) -> FourierMap:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_features, d))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    return FourierMap(w, b)


@dataclass
class KernelSVM:
    classes: list
    fmap: FourierMap
    cols: list[str]
    pairs: list[tuple[int, int, np.ndarray, float]]   # (a, b, coefficients, intercept)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Adds ``out``: the class with the most pair votes (first class on ties)."""
        staged = df.withColumn("_z", self.fmap.columns(self.cols))
        margins = {}
        for n, (a, b, coef, icpt) in enumerate(self.pairs):
            products = F.zip_with("_z", F.array(*[F.lit(float(w)) for w in coef]), lambda x, y: x * y)
            margins[f"_m{n}"] = F.aggregate(products, F.lit(float(icpt)), lambda acc, x: acc + x)
        if margins:
            staged = staged.withColumns(margins)
        votes = F.array(*[F.when(F.col(f"_m{n}") > 0, F.lit(b)).otherwise(F.lit(a))
                          for n, (a, b, _, _) in enumerate(self.pairs)]) if self.pairs \
            else F.array(F.lit(0))
        staged = staged.withColumn("_v", votes)
        def votes_for(i):
            return F.size(F.filter("_v", lambda v: v == F.lit(i)))
        counts = F.array(*[votes_for(i) for i in range(len(self.classes))])
        staged = staged.withColumn("_n", counts)
        best = F.array_position("_n", F.array_max("_n")) - 1
        labels = F.array(*[F.lit(c) for c in self.classes])
        return (staged.withColumn(out, F.try_element_at(labels, (best + 1).cast("int")))
                .drop("_z", "_v", "_n", *margins))


def fit_kernel_svm(train: DataFrame, cols: list[str], label: str, c: float = 1.0,
                   gamma: float | None = None, n_features: int = 128, seed: int = 42,
                   max_iter: int = 50, tol: float = 1e-5, parallelism: int = 8) -> KernelSVM:
    """Fit the approximate RBF SVM; gamma defaults to 1 / (d * pooled variance)."""
    if gamma is None:
        var = pooled_variance(train, cols)
        gamma = 1.0 / (len(cols) * var) if var > 0 else 1.0
    fmap = fourier_map(gamma, len(cols), n_features, seed)
    sizes = {r[label]: int(r["count"]) for r in train.groupBy(label).count().collect()}
    classes = sorted(sizes)
    index = {v: i for i, v in enumerate(classes)}
    counts = {i: sizes[v] for v, i in index.items()}
    # Each solver iteration is one Spark job; small inputs need few tasks per job.
    tasks = max(1, -(-sum(counts.values()) * n_features // TASK_VALUES))
    if tasks > 1:
        train = train.repartition(tasks)
    mapping = F.create_map(*[x for v, i in index.items() for x in (F.lit(v), F.lit(i))])
    featured = (train.withColumn("_y", mapping[F.col(label)])
                .withColumn("features", array_to_vector(fmap.columns(cols)))
                .select("_y", "features"))
    featured = materialize(featured).coalesce(tasks)

    def fit_pair(pair):
        a, b = pair
        rows = featured.where(F.col("_y").isin(a, b)).withColumn(
            "label", (F.col("_y") == b).cast("double"))
        n = counts.get(a, 0) + counts.get(b, 0)
        model = LinearSVC(maxIter=max_iter, tol=tol, regParam=1.0 / (c * max(n, 1)),
                          standardization=False, fitIntercept=True).fit(rows)
        return a, b, model.coefficients.toArray(), float(model.intercept)

    pairs = [(a, b) for a in range(len(classes)) for b in range(a + 1, len(classes))]
    fitted = []
    if pairs:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pairs)))) as pool:
            fitted = list(pool.map(fit_pair, pairs))
    return KernelSVM(classes, fmap, cols, fitted)
