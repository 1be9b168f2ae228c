"""Documents dealt to shards that stand in racks and regions.

Every shard has a path (region, rack, shard) and a weight; a rack weighs as much as its
shards, a region as much as its racks.  A document goes down this tree: at each
level every branch gets a number drawn from the hash of the document's key and the branch,
divided by the branch's weight, and the smallest wins.  A branch thus gets its share by
weight, and a document changes its branch only if the weight of its old or its new branch
changed against the others: rows move out of branches that lost weight and into
those that gained some.  A new region takes rows only into itself.

Shards are written as Parquet folders of evenly sized files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import new_folder, read, small, store

#: Path of each shard, its number last, and its weight.
Shards = Sequence[tuple[tuple, float]]


def _branches(shards: Shards) -> dict[str, dict[str, float]]:
    """The branches below every inner node of the tree and their weights."""
    below: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for path, weight in shards:
        names = ["/".join(map(str, path[:n])) for n in range(len(path) + 1)]
        for node, branch in zip(names, names[1:], strict=False):
            below[node][branch] += weight
    return below


def choose_shard(key: Column, shards: Shards) -> Column:
    """The number of the shard that a key belongs to; the key and the tree alone decide.

    All paths have the same length, and weights are 0 or more; shards of weight 0 get nothing.
    """
    shards = [(path, weight) for path, weight in shards if weight > 0]
    if not shards or len({len(path) for path, _ in shards}) > 1:
        raise ValueError("shards need weights above 0 and paths of one length")

    def draw(branch: Column) -> Column:
        evenly = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(evenly) / branch["weight"]).alias("draw"), branch["name"].alias("name"))

    tree = F.create_map(*(x for node, branches in _branches(shards).items() for x in (
        F.lit(node), F.array(*(F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
                               for name, weight in branches.items())))))
    node = F.lit("")
    for _ in shards[0][0]:
        node = F.array_min(F.transform(tree[node], draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def document_key() -> Column:
    """doc_id as text; rows without one go by their text."""
    return F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))


def write_shards(docs: DataFrame, shards: Shards, key: Column | None = None) -> DataFrame:
    """Write every row of ``docs`` to its shard and return the stored rows with shard and slot.

    Slots number the rows of each shard from 0 in the order they are stored in.
    Rows go by ``key``, by default ``document_key()``.  Null and empty texts and repeated rows are
    stored like any others.  Columns of ``docs`` that are called shard or slot are replaced.

    A shard's rows are split over as many tasks as their size asks for, so neither a
    heavy shard nor one key that a third of all rows carry ends in one task.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "shards")
    rows = docs.drop("shard", "slot")
    placed = rows.withColumn("shard", choose_shard(document_key() if key is None else key, shards))
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(T.StructType([*rows.schema, T.StructField("shard", T.IntegerType())])).parquet(path)
    about = stored.metadataColumn("_metadata")
    stored = stored.select(F.struct(*rows.columns).alias("row"), "shard", about["file_name"].alias("file"), about["row_index"].alias("place"))
    # One row for each file.
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = store(stored.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("rows"))
                  .select("shard", "file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")), "shard-files")
    return stored.join(small(files), ["shard", "file"]).select("row.*", "shard", (F.col("before") + F.col("place")).alias("slot"))


#: Two regions of two racks of two shards, and the same with one more shard in a region of its own.
EIGHT_SHARDS = [((f"region{n // 4}", f"rack{n // 2}", n), 1.0) for n in range(8)]
NINE_SHARDS = [*EIGHT_SHARDS, (("region2", "rack4", 8), 1.0)]


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among eight, the size and checksum of its stored text, and
    its shard if there were nine.

    ``size`` is the text's length in bytes plus one; null texts count as empty.
    """
    stored = write_shards(read(spark, data_dir, "documents"), EIGHT_SHARDS)
    text = F.coalesce("text", F.lit(""))
    return stored.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot", choose_shard(document_key(), NINE_SHARDS).alias("grown_shard"))
