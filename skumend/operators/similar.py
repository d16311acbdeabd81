"""Similar names and similar files, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumend.operators.ranking import occurrence_number

#: Longer names are compared by their halves: leaving out each character in turn would take the square of the length.
MAX_DELETIONS = 200


def _deletion_keys(names: DataFrame) -> DataFrame:
    """``(name, key)``: names one edit apart share a key.

    If a character is replaced, both names are equal without that place.  If one
    is inserted, the longer name without it is the shorter name.
    """
    name = F.col("name")

    def keys(i: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
        return F.array(F.xxhash64(i, rest), F.xxhash64(rest))

    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    found = F.concat(F.flatten(F.transform(places, keys)), F.array(F.xxhash64(name)))
    return names.select("name", F.explode(F.array_distinct(found)).alias("key"))


def _half_keys(names: DataFrame) -> DataFrame:
    """``(name, key)``: of two names one edit apart, the first or the last halves are equal.

    The halves are those of the shorter name, so each name is cut for its own length and for one less.
    """
    n = names.select("name", F.explode(F.array(F.length("name"), F.length("name") - 1)).alias("n"))
    half = n.withColumn("half", F.floor(F.col("n") / 2).cast("int"))
    keys = F.array(F.xxhash64(F.lit("left"), "n", F.expr("left(name, half)")), F.xxhash64(F.lit("right"), "n", F.expr("right(name, n - half)")))
    return half.select("name", F.explode(keys).alias("key"))


def one_edit_apart(names: DataFrame) -> DataFrame:
    """All pairs of the distinct non-NULL names in ``names(name)`` that differ by one inserted, deleted or replaced character.

    Returns ``name``, the first by code point, and ``similar_name``.
    """
    names = names.select("name").where("name is not null").distinct()
    # Names are small, but have two keys for each character: without this, a few tasks would make the keys of all.
    # Dealt by the name itself, they would stay where ``distinct`` left them.
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), F.xxhash64("name"))
    long = F.length("name") > MAX_DELETIONS
    # Names around the limit get both kinds of keys, as their partner may lie on its other side.
    keys = _deletion_keys(names.where(F.length("name") <= MAX_DELETIONS + 1)).unionByName(_half_keys(names.where(long)))
    # Spark takes the keys to be as small as the names and would send them to every task.
    pairs = keys.hint("merge").join(keys.select("key", F.col("name").alias("similar_name")), "key").where("name < similar_name")
    # Equal hashes and equal halves are no proof.
    return pairs.select("name", "similar_name").where(F.levenshtein("name", "similar_name", 1) == 1).distinct()


def mostly_contained(contents: DataFrame, order: DataFrame) -> DataFrame:
    """Pairs of sets of which the later one holds more than half of the earlier one.

    ``contents`` is ``(id, value)`` without repeats, ``order`` gives each ``id`` its
    ``at``.  Returns ``id``, ``earlier_id``, ``earlier_size``, ``size`` and ``shared``.

    If more than half of a set is shared, then so is at least one of the rarer half of
    its values.  So only sets that share one of these are counted, and values
    that nearly every set holds bring no pairs together.
    """
    sizes = contents.groupBy("id").agg(F.count("*").alias("size"))
    rarity = contents.groupBy("value").agg(F.count("*").alias("held"))
    ranked = occurrence_number(contents.join(rarity.where("held > 1"), "value").select("id", "held", "value"), ["id"], ["held", "value"])
    # Values of a single set come first in the order; they are shared with none.
    alone = sizes.join(ranked.groupBy("id").agg(F.count("*").alias("common")), "id").select("id", "size", (F.col("size") - F.col("common")).alias("alone"))
    rare = ranked.join(alone, "id").where(F.col("alone") + F.col("rn") <= F.ceil(F.col("size") / 2)).select(F.col("id").alias("earlier_id"), "value")
    times = order.select("id", "at")
    earlier = times.select(F.col("id").alias("earlier_id"), F.col("at").alias("earlier_at"))
    met = rare.join(contents, "value").where("id != earlier_id").select("id", "earlier_id").distinct()
    met = met.join(times, "id").join(earlier, "earlier_id")
    met = met.where((F.col("earlier_at") < F.col("at")) | ((F.col("earlier_at") == F.col("at")) & (F.col("earlier_id") < F.col("id"))))
    both = met.select("id", "earlier_id").join(contents.select(F.col("id").alias("earlier_id"), "value"), "earlier_id").join(contents, ["id", "value"])
    shared = both.groupBy("id", "earlier_id").agg(F.count("*").alias("shared"))
    found = shared.join(sizes, "id").join(sizes.select(F.col("id").alias("earlier_id"), F.col("size").alias("earlier_size")), "earlier_id")
    return found.where(2 * F.col("shared") > F.col("earlier_size")).select("id", "earlier_id", "earlier_size", "size", "shared")
