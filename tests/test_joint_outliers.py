"""Joint outliers against the same rounds in numpy, on made-up rows."""

import numpy as np

from plumbline.operators import joint_outliers as joint
from plumbline.plans.exports import joint_outliers

SCHEMA = "source_version string, row_index bigint, customer_id bigint, credit_limit double, orders_count int, lifetime_value double"


def rounds(x, limit):
    left, found = np.arange(len(x)), {}
    for k in range(1, 1000):
        away = x[left] - x[left].mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(x[left].T)), away)
        far = distance > limit
        if not far.any():
            return found
        found |= {int(i): (k, d) for i, d in zip(left[far], distance[far])}
        left = left[~far]


def made_up(n=3000):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 4))
    x[:, 1] = x[:, 0] + 0.1 * x[:, 1]
    x[:40, 2] *= np.linspace(3, 300, 40)  # the largest hide the others
    x[40] = [1.5, -1.5, 0, 0]  # odd together only
    x[:, 2] = np.round(100 * x[:, 2])
    return x


def test_same_rounds_as_numpy(spark, tmp_dir, monkeypatch):
    x = made_up()
    rows = [("v", i, int(1e6 * a), 1e5 * b, int(c), d) for i, (a, b, c, d) in enumerate(x.tolist())]
    odd = [("v", -1, 1, None, 1, 1.0), ("v", -2, 1, float("nan"), 1, 1.0), ("v", -3, 1, float("inf"), 1, 1.0)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_dir}/customer_rows.parquet")
    want = rounds(np.array([r[2:] for r in rows], dtype=float), 18.467)
    assert max(k for k, _ in want.values()) > 2
    for at_once in (8, 2):
        monkeypatch.setattr(joint, "ROUNDS_AT_ONCE", at_once)
        found = {r["row_index"]: r for r in joint_outliers(spark, tmp_dir).collect()}
        assert found.keys() == want.keys()
        for i, (k, distance) in want.items():
            assert found[i]["round"] == k and abs(found[i]["distance"] / distance - 1) < 1e-6
    assert found[40]["normal_alone"] and not found[39]["normal_alone"]


def test_copies_weigh_and_give_one_row(spark):
    rng = np.random.default_rng(6)
    x = [*rng.normal(size=(200, 2)).tolist(), [50.0, 50.0], [50.0, 50.0]]
    df = spark.createDataFrame([(min(i, 200), *r) for i, r in enumerate(x)], "id int, a double, b double")
    found = joint.joint_outliers(df, ["a", "b"], ["id"], 13.8).collect()
    assert {r["id"]: r["round"] for r in found} == {min(i, 200): k for i, (k, _) in rounds(np.array(x), 13.8).items()}


def test_no_inverse_and_no_rows(spark):
    df = spark.range(100).selectExpr("id", "double(id * id) a", "double(id * id) * 3 + 1 b", "5.0D c")
    for names in (["a", "b"], ["a", "c"]):
        assert joint.joint_outliers(df, names, ["id"], 1.0).count() == 0
    assert joint.joint_outliers(df.where("id < 0"), ["a", "b"], ["id"], 1.0).count() == 0


def test_most_rounds_leave_out_the_rows_near_the_mean(spark, monkeypatch):
    x, read, found = np.random.default_rng(7).lognormal(0, 0.5, (2000, 2)), [], joint.moments
    monkeypatch.setattr(joint, "moments", lambda rows, names: read.append(found(rows, names)) or read[-1])
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(x.tolist())], "id int, a double, b double")
    got = {r["id"]: r["round"] for r in joint.joint_outliers(df, ["a", "b"], ["id"], 13.8).collect()}
    assert got == {i: k for i, (k, _) in rounds(x, 13.8).items()}
    assert 2 * sum(m.count > len(x) / 2 for m in read) <= max(got.values()) + 1
