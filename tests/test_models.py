"""Splits, nearest neighbours and the kernel SVM on rows the tests build."""

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from almanac.operators import svm
from almanac.operators.knn import cell_size, nearest_neighbour
from almanac.operators.splits import holdout_split, stratified_quotas, stratified_split
from almanac.operators.svm import FourierMap, KernelSVM, fit_kernel_svm
from almanac.plans.classify import _accuracy, load_svm, save_svm


def labelled(spark, n_per_class=50):
    rows = [(i, f"c{i % 3}") for i in range(3 * n_per_class)]
    return spark.createDataFrame(rows, "id long, label string")


def test_holdout_sizes_are_exact_and_stable(spark):
    df = labelled(spark)
    a = holdout_split(df, "id", seed=3)
    b = holdout_split(df.repartition(5), "id", seed=3)
    assert a.where("is_test").count() == 38
    assert sorted(r.id for r in a.where("is_test").collect()) == \
        sorted(r.id for r in b.where("is_test").collect())


def test_two_thirds_cut(spark):
    from almanac.operators.splits import head_split
    assert head_split(labelled(spark), "id", 1).where("NOT is_test").count() == 100


def test_stratified_quotas(spark):
    assert stratified_quotas({"a": 50, "b": 50, "c": 50}) == {"a": 15, "b": 15, "c": 15}
    q = stratified_quotas({"a": 45, "b": 33, "c": 22}, Fraction(3, 10))
    assert q == {"a": 13, "b": 10, "c": 7}   # 13.5, 9.9, 6.6: remainders go to b and c
    got = stratified_split(labelled(spark), "id", "label", 42).where("is_test") \
        .groupBy("label").count().collect()
    assert {r.label: r["count"] for r in got} == {"c0": 15, "c1": 15, "c2": 15}


def test_grid_nearest_neighbour_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up points on a coarse lattice, so exact ties and repeated points occur.
    pts = np.round(rng.normal(0, 1, size=(400, 4)), 1)
    pts[50:60] = pts[0]
    labels = [f"v{i % 4}" for i in range(400)]
    cols = ["a", "b", "c", "d"]
    rows = [(i, *map(float, p), labels[i]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, lab string")
    queries, cands = df.where("id % 5 = 0"), df.where("id % 5 != 0")
    got = {r.id: (r.nearest_id, r.distance) for r in
           nearest_neighbour(queries, cands, "id", cols, "lab").collect()}
    cand_idx = [i for i in range(400) if i % 5]
    for q in range(0, 400, 5):
        d = np.sqrt(((pts[cand_idx] - pts[q]) ** 2).sum(axis=1))
        best = min(zip(d, cand_idx))
        assert got[q][0] == best[1]
        assert abs(got[q][1] - best[0]) < 1e-12


def test_far_outlier_keeps_cells_small(spark):
    rng = np.random.default_rng(1)
    rows = [tuple(map(float, p)) for p in rng.uniform(size=(500, 2))]
    plain = cell_size(spark.createDataFrame(rows, "a double, b double"), ["a", "b"])
    with_outlier = cell_size(spark.createDataFrame(rows + [(1e6, -1e6)], "a double, b double"), ["a", "b"])
    assert abs(with_outlier / plain - 1) < 0.05


def test_saved_svm_gives_the_same_labels(spark, tmp_path):
    rng = np.random.default_rng(2)
    model = KernelSVM(["ash", "elm", "oak"], FourierMap(rng.normal(size=(16, 2)), rng.uniform(0, 6, 16)), ["x2", "x1"],
                      [(a, b, rng.normal(size=16), float(rng.normal())) for a, b in ((0, 1), (0, 2), (1, 2))])
    save_svm(spark, model, str(tmp_path / "svm"))
    points = spark.createDataFrame([tuple(map(float, p)) for p in rng.normal(size=(60, 2))], "x1 double, x2 double")
    want = model.transform(points).collect()
    assert load_svm(spark, str(tmp_path / "svm")).transform(points).collect() == want
    assert len({r.prediction for r in want}) > 1


def test_kernel_svm_solves_xor(spark):
    rng = np.random.default_rng(3)
    pts = rng.uniform(-1, 1, size=(400, 2))
    rows = [(float(a), float(b), int((a > 0) != (b > 0))) for a, b in pts]
    df = spark.createDataFrame(rows, "x1 double, x2 double, label int")
    model = fit_kernel_svm(df, ["x1", "x2"], "label")
    acc = model.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    corners = spark.createDataFrame([(0.5, 0.5, 0), (-0.5, 0.5, 1), (0.5, -0.5, 1), (-0.5, -0.5, 0)],
                                    "x1 double, x2 double, label int")
    assert all(r.prediction == r.label for r in model.transform(corners).collect())


def test_accuracy_counts_only_test_rows(spark):
    rows = [("a", "a", True), ("a", "b", True), ("b", "b", True), ("b", None, True), ("a", "b", False), ("b", "b", False)]
    frame = spark.createDataFrame(rows, "truth string, found string, is_test boolean")
    assert tuple(_accuracy(frame, "truth", "found").first()) == (2, 4, 2, 0.5)
    assert tuple(_accuracy(frame.where("not is_test"), "truth", "found").first()) == (2, 0, 0, None)


def test_solver_tasks_hold_few_features_however_the_input_is_split(spark, monkeypatch):
    tasks = []

    class Solver(svm.LinearSVC):
        def fit(self, rows, params=None):
            tasks.append(rows.rdd.getNumPartitions())
            return super().fit(rows, params)

    monkeypatch.setattr(svm, "LinearSVC", Solver)
    monkeypatch.setattr(svm, "TASK_VALUES", 16_000)
    points = spark.range(0, 2000, 1, 1).select(((F.col("id") % 40) / 20 - 1).alias("x1"), (F.col("id") / 1000 - 1).alias("x2"))
    fit_kernel_svm(points.withColumn("label", F.col("x1") * F.col("x2") > 0), ["x1", "x2"], "label", n_features=64, max_iter=2)
    assert tasks == [8]
