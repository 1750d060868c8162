"""Large groups, many vectors and many names: results against plain versions."""

import random
import string
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from eventlane.llm.components import connected_components
from eventlane.llm.near_vectors import near_vectors, table_sizes
from eventlane.llm.secrets import find_secrets
from eventlane.llm.spread import with_group_value


def test_group_values_of_large_small_and_null_groups(spark):
    rows = [(0, i) for i in range(500)] + [(1, 7), (1, 7), (2, None), (None, 3)]
    frame = spark.createDataFrame(rows, "key long, x long")
    joined, groups = with_group_value(frame, "key", "x", F.sum, "x", "total")
    sums = {0: sum(range(500)), 1: 14, 2: None}
    assert {r.key: r.total for r in groups.where("key is not null").collect()} == sums
    assert sorted(map(str, joined.select("key", "x", "total").collect())) == sorted(
        str(r) for r in spark.createDataFrame([(k, x, sums[k]) for k, x in rows if k is not None],
                                              "key long, x long, total long").collect())


def test_components_of_a_star_and_a_chain(spark):
    links = [(500, i) for i in range(300)] + [(i, i + 1) for i in range(1000, 1040)] + [(None, 3), (4, 4)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in [*range(1, 300), 500]} | {i: 1000 for i in range(1001, 1041)}


def test_tables_find_pairs_near_the_least_cosine(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((1500, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = rng.standard_normal(base.shape)
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = rng.uniform(0.85, 0.95, (1500, 1))
    vectors = np.r_[base, cosine * base + np.sqrt(1 - cosine ** 2) * away]
    want = ((vectors @ vectors.T) >= 0.9).sum(axis=1) - 1
    found = near_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>"))
    links = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    assert (links <= want).all() and links.sum() >= 0.98 * want.sum()
    small, large = table_sizes(10_000, 0.9), table_sizes(10_000_000, 0.9)
    assert small[0] < large[0] < 10 * small[0] and small[1] < large[1]


def test_random_keys_are_told_from_names(spark):
    # made-up names and keys
    words = ("get", "user", "account", "version", "cache", "input", "table", "window", "report")
    names = [f"{a}{b.title()}{c.title()}By{i}FromCache" for i, (a, b, c) in enumerate(product(words, repeat=3))]
    names += [f"{a}_{b}_{c}_{i % 7}" for i, (a, b, c) in enumerate(product(words[2:], repeat=3))]
    draw = random.Random(3)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) + "7x" for _ in range(60)]
    texts = names + keys + ["getUserAccountById2FromCache"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    reported = {r.doc_id for r in found.where("spans like 'random%'").collect()}
    right = {i for i in reported if len(names) <= i < len(names) + len(keys)}
    assert len(right) >= 55 and len(reported - right) <= 3 and len(texts) - 1 not in reported
