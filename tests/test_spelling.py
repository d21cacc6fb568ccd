"""Suggested names against a comparison of all pairs, on names made up for the test."""

from __future__ import annotations

import random

from airshed.plans.spelling import closest_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(spark, names, candidates):
    frames = [spark.createDataFrame([(n,) for n in x], f"{c} string") for x, c in ((names, "name"), (candidates, "candidate"))]
    return sorted(map(tuple, closest_names(*frames).collect()))


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(4)
    candidates = ["".join(rng.choices("abdนé ", k=rng.randint(1, 12))).strip() + "x" for _ in range(80)] + ["Chiang  Mai", "chiang mai"]
    names = [c[:i] + rng.choice(["", "q", "zz"]) + c[i + 1:] for i, c in enumerate(candidates[:30], 1)]
    names += ["", "Chiang\tMay ", "0", "98765432109876543210987654321", candidates[0].upper()]
    want = []
    for name in set(names):
        best = sorted((edits(*(" ".join(x.lower().split()) for x in (name, c))), c) for c in set(candidates))[:3]
        want += [(name, i, c, n) for i, (n, c) in enumerate(best, 1)]
    assert closest(spark, names + [None], candidates + [None, candidates[3]]) == sorted(want)


def test_few_candidates_are_all_given(spark):
    assert closest(spark, ["abc"], ["xyzxyz", "b"]) == [("abc", 1, "b", 2), ("abc", 2, "xyzxyz", 6)]
    assert closest(spark, ["abc"], []) == closest(spark, [], ["abc"]) == []


def most_rows_made(plan) -> int:
    """The most rows that one step of an executed plan gave."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows_made(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return most_rows_made(plan.plan())
    given = plan.metrics().get("numOutputRows")
    inputs = plan.children()
    return max([given.get().value() if given.isDefined() else 0, *(most_rows_made(inputs.apply(i)) for i in range(inputs.size()))])


def test_pairs_of_names_are_no_rows(spark):
    rng = random.Random(7)
    made = sorted({"".join(rng.choice(["ba", "de", "ni", "ko", "lu"]) for _ in range(7)) for _ in range(2100)})
    rng.shuffle(made)
    names, candidates = made[:100], made[100:2100]
    close = closest_names(*(spark.createDataFrame([(n,) for n in x], f"{c} string") for x, c in ((names, "name"), (candidates, "candidate"))))
    assert len(close.collect()) == 3 * len(names)
    assert len(candidates) <= most_rows_made(close._jdf.queryExecution().executedPlan()) <= len(names) * len(candidates) // 10
