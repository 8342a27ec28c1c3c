"""Mixing of sources: sizes, targets, copies, and the same result again."""

import random

from meridian.llm.mixing import mix

SCHEMA = "doc_id long, text string, source string, size int, taken int"


def corpus() -> list[tuple]:
    rng = random.Random(5)
    rows = [(n, "word " * int(rng.lognormvariate(3, 1.2)), "hot", 1, 1) for n in range(300)]
    rows += [(1000 + n, "é x y z\n" * rng.randrange(1, 40), ("a", "b", "é", "", None)[n % 5], 1, 1) for n in range(200)]
    return rows + [(2000, None, "hot", 1, 1), (2001, "", "hot", 1, 1), (2002, " \t\n", "void", 1, 1), (None, "no id", "a", 1, 1)]


def test_sources_reach_their_targets_with_whole_documents(spark):
    rows = corpus()
    found = mix(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    words = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    source = {row[0]: row[2] for row in rows}
    assert {row.doc_id: row.size for row in found} == words and len(found) == len(rows)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in found)
    # Shared by weight, and shared again as long as a source would exceed twice its size.
    names = sorted(set(source.values()) - {None}, key=str.encode) + [None]
    sizes = {name: sum(words[key] for key in words if source[key] == name) for name in names}
    weight, target = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        free = [name for name in names if name not in target]
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[name] for name in free)
        full = {name: 2 * sizes[name] for name in free if level * weight[name] > 2 * sizes[name]}
        target |= full or {name: level * weight[name] for name in free}
        if not full:
            break
    for row in found:
        assert abs(row.target - target[source[row.doc_id]]) < 1e-6 and row.source_size == sizes[source[row.doc_id]]
    for name in names:
        taken = sum(row.taken for row in found if source[row.doc_id] == name)
        assert abs(taken - target[name]) <= max(2, 0.01 * target[name])


def test_the_mix_does_not_depend_on_partitions(spark):
    rows = corpus()
    first = sorted(mix(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), key=str)
    random.Random(1).shuffle(rows)
    assert first == sorted(mix(spark, spark.createDataFrame(rows, SCHEMA).repartition(11)).collect(), key=str)


def test_longer_documents_come_more_often(spark):
    rows = [(n, "w " * (4 if n % 2 else 400), ("a", "b", "c")[n % 3], 1, 1) for n in range(1200)]
    found = [row for row in mix(spark, spark.createDataFrame(rows, SCHEMA)).collect() if row.target < row.source_size]
    copies = {size: sum(row.taken / size for row in found if row.size == size) for size in (4, 400)}
    assert 0 < copies[4] < copies[400]


def test_nothing_to_mix(spark):
    assert mix(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = mix(spark, spark.createDataFrame([(1, None, None, 1, 1)], SCHEMA)).collect()
    assert tuple(row) == (1, 0, 0, 0.0, 0)
