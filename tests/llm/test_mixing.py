"""Mixing to target weights against plain apportionment and the laws of a mix."""

from __future__ import annotations

import heapq
import random

import pytest

from txrisk.llm import mixing


def seats_by_quotients(votes: dict, seats: int) -> dict:
    """Gives out one seat after the other."""
    quota = dict.fromkeys(votes, 0)
    heap = [(-v, p) for p, v in votes.items() if v > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, party = heap[0]
        quota[party] += 1
        heapq.heapreplace(heap, (-votes[party] / (2 * quota[party] + 1), party))
    return quota


def test_quotas_equal_seats_given_out_one_by_one(spark):
    random.seed(4)
    groups = {
        0: ({p: random.random() ** 4 for p in range(40)}, 7), 1: ({p: 1.0 for p in range(9)}, 31),
        2: ({p: 10.0**p for p in range(7)}, 1000), 3: ({0: 0.0, 1: 0.0}, 5), 4: ({0: 3.0}, 4), 5: ({p: random.random() for p in range(30)}, 0),
        6: ({0: 1e6} | {p: 0.49 for p in range(1, 60)}, 1_000_000),
    }
    rows = [(g, p, float(v), n) for g, (votes, n) in groups.items() for p, v in votes.items()]
    got = mixing.apportion(spark.createDataFrame(rows, "g int, p int, v double, n long"), "g", "p", "v", "n").collect()
    want = {g: seats_by_quotients(*case) for g, case in groups.items()}
    assert len(got) == len(rows)
    assert {(r.g, r.p): r.quota for r in got} == {(g, p): n for g, quota in want.items() for p, n in quota.items()}


def test_targets_equal_resharing_until_none_is_above(spark):
    random.seed(5)
    sources = {f"s{i}": (random.choice([1.0, 2.0, 5.0]), int(10 ** random.uniform(0, 5))) for i in range(30)} | {"none": (1.0, 0)}
    want, level = {}, 0.0
    while True:
        # Sources at their caps stay there; the rest share what is left.
        free = {s: w for s, (w, size) in sources.items() if s not in want}
        level = (sum(size for _, size in sources.values()) - sum(want.values())) / sum(free.values())
        above = {s: 3 * sources[s][1] for s, w in free.items() if w * level > 3 * sources[s][1]}
        if not above:
            break
        want |= above
    want |= {s: w * level for s, w in free.items()}
    df = spark.createDataFrame([(s, w, n) for s, (w, n) in sources.items()], "source string, weight double, source_size long")
    assert {r.source: pytest.approx(r.target) for r in mixing.targets(df).collect()} == want


def test_mix_meets_its_targets(spark):
    random.seed(6)
    docs = [(i, random.choice(["a", "a", "a", "b", None]), " ".join(f"w{j}" for j in range(random.choice([0, 3, 50, 700])))) for i in range(400)]
    docs += [(None, "b", "x y"), (1000, "c", None), (1001, "", "\n "), (7, "a", "x"), (7, "a", "x"), (1002, "a", "long " * 20000)]
    table = spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, source string, text string, taken string")
    table = table.withColumn("size", mixing.word_count())
    weights = spark.createDataFrame([("a", 1.0), ("b", 9.0), ("c", 1.0), (None, 2.0)], "source string, weight double")
    options = dict(seed=3, shard_words=5000)
    mixed = mixing.mix(table, weights, **options).cache()
    rows = mixed.collect()
    assert len(rows) == len(docs) and mixed.columns == ["doc_id", "source", "text", "size", *mixing.ADDED]
    by_source = {}
    for r in rows:
        assert r.size == len((r.text or "").split()) == sum(p.length for p in r.pieces)
        assert 0 <= r.taken == sum(p.length * p.times for p in r.pieces) <= 3 * r.size
        target, taken = by_source.get(r.source, (r.target, 0))
        assert target == r.target
        by_source[r.source] = target, taken + r.taken
    assert sum(t for t, _ in by_source.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(target - taken) <= max(64, 0.02 * target) for target, taken in by_source.values())
    assert by_source[""] == (0, 0)
    pieces = mixing.mixed_texts(mixed).collect()
    assert sum(len(p.text.split(" ")) * p.times for p in pieces) == sum(r.taken for r in rows)
    again = mixing.mix(table.repartition(5), weights, **options).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    weights = spark.createDataFrame([], "source string, weight double")
    assert mixing.mix(empty, weights).count() == 0
    assert [r.taken for r in mixing.mix(spark.createDataFrame([(1, "a", 0)], empty.schema), weights).collect()] == [0]
