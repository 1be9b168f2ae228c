"""The hash tree against a walk in plain Python, and shards against the rows put into them."""

import math
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tessera.llm.sharding import EIGHT_SHARDS, NINE_SHARDS, choose_shard, write_shards

UNEVEN = [(("a", "p", 0), 1.0), (("a", "q", 1), 2.5), (("b", "p", 2), 0.5), (("b", "p", 3), 4.0), (("c", "p", 4), 0.0)]


def walk(key, shards):
    node = ()
    while len(node) < len(shards[0][0]):
        weights = Counter()
        for path, weight in shards:
            if path[:len(node)] == node:
                weights[path[:len(node) + 1]] += weight

        def draw(branch, weights=weights):
            name = "/".join(map(str, branch)).encode()
            hashed = xxhash.xxh64_intdigest(name, xxhash.xxh64_intdigest(key.encode(), 42))
            return -math.log(((hashed >> 11) + 0.5) / 2**53) / weights[branch]

        node = min((b for b in weights if weights[b]), key=draw)
    return node[-1]


def test_rows_go_down_the_tree(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    for shards in (UNEVEN, EIGHT_SHARDS):
        got = keys.select("key", choose_shard(F.col("key"), shards)).collect()
        assert all(shard == walk(key, shards) for key, shard in got)


def test_shares_follow_weights_and_moves_stay_in_changed_branches(spark):
    heavier = [(path, 3.0 if path[-1] == 3 else weight) for path, weight in EIGHT_SHARDS]
    key = F.col("id").cast("string")
    rows = spark.range(40_000).select(*(choose_shard(key, s).alias(n) for n, s in (("old", EIGHT_SHARDS), ("grown", NINE_SHARDS), ("heavier", heavier))))
    moves = Counter(map(tuple, rows.collect()))
    old = Counter()
    for (a, grown, changed), n in moves.items():
        old[a] += n
        assert grown in (a, 8)
        # Shard 3 stands in rack 1 of region 0: nothing leaves it, and region 1 takes nothing.
        assert changed == a or (a != 3 and changed < 4 and (a >= 4 or changed == 3 or (a < 2 and changed < 4)))
        assert not (a == 2 and changed < 2) and not (a < 2 and changed < 2 and a != changed)
    assert all(abs(old[s] - 5000) < 400 for s in range(8))
    assert abs(sum(n for (_, grown, _), n in moves.items() if grown == 8) - 40_000 / 9) < 400


def test_every_row_is_stored_once(spark):
    texts = [None, "", "é" * 500_000, "same", "same"] + [f"text {i}" for i in range(300)]
    rows = [(None if i % 50 == 7 else i // 2, t, "x", i) for i, t in enumerate(texts)] + [(5, "hot", "x", 0)] * 400
    docs = spark.createDataFrame(rows, "doc_id long, text string, Shard string, slot_file int")
    stored = write_shards(docs.repartition(7), EIGHT_SHARDS)
    assert stored.columns == ["doc_id", "text", "slot_file", "shard", "slot"]
    got = stored.collect()
    assert Counter((r.doc_id, r.text, r.slot_file) for r in got) == Counter((d, t, i) for d, t, _, i in rows)
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert write_shards(docs.limit(0), EIGHT_SHARDS).count() == 0
