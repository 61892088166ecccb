"""Near-duplicate documents by bottom-k sketches.

Every word shingle of a text is hashed once, and the k smallest hashes are its
sketch. Texts that share most shingles share most of their sketches, so:

1. texts with the same set of shingles become one class at once,
2. inverted lists of the retained hashes say which classes overlap. Linked
   texts also have many of their very smallest hashes in common, so classes
   that share too few of these are left out first. Of the others only the
   rarest hashes are listed: two sketches that share enough must meet in one of
   them, while passages that half the corpus has are hardly listed,
3. every class is first held against the one centre that it meets most often,
   which joins large groups without comparing all their members. What stays
   apart in a large group is told by its differences from the centre: two texts
   of which one is not linked with the centre can only be linked if they differ
   from it in the same shingles. Elsewhere the members of a list that are still
   apart are compared, if enough of their shingles occur in other texts at all,
4. the sketch of the union estimates the similarity and drops clear misses. Bit
   maps of the whole sets tell how many shingles differ at least, which drops
   most of those that lie just below the limit,
5. the full sets decide.

Up to k shingles the sketch is the whole set. Where no linked text can have
more, steps 2 to 5 are exact. Elsewhere the bounds allow for 5.5 standard
deviations of the sampling error. An exact run keeps all hashes instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.hashing import distinct, shingles, text_bytes, words
from waymark.llm.tasks import documents, identified_texts, map_texts, saved

WIDTH = 5
#: Two texts are linked from this share of common shingles on, in per cent.
SIMILARITY = 75
RETAINED = 160

#: Retained hashes of an exact run: more than any text has.
_ALL = (1 << 31) - 1

#: Smallest hashes by which a cut sketch meets another, and how many of them linked texts share, but for one pair in 200 million.
_SMALLEST = 32
_LEAST_MET = 9

#: Hashes compared to estimate a similarity, and the least estimate that is looked into.
_ESTIMATED = 64
_LEAST_ESTIMATE = SIMILARITY / 100 - 5.5 * float(np.sqrt(SIMILARITY * (100 - SIMILARITY) / _ESTIMATED)) / 100


#: Size of the bit maps; a power of two.
_BITS = 2048

#: Classes around one centre from which on they are compared by their differences from it.
_CROWDED = 20

#: Ids sent to every task to pick rows with; they take about 100 MB there. Longer lists are joined by a shuffle.
_SENT_IDS = 2_000_000


def _set_of(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct shingles, in rising order."""
    return distinct(shingles(words(text_bytes(text))[0], WIDTH).view(np.int64))


def _fingerprint(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _bit_map(shingle_set: np.ndarray) -> np.ndarray:
    """Which of ``_BITS`` cells hold a shingle, 64 to a number."""
    cells = np.zeros(_BITS, dtype=np.uint8)
    cells[shingle_set & (_BITS - 1)] = 1
    return np.packbits(cells).view(np.int64)


def _signatures(texts: list[str | None], retained: int) -> dict[str, list]:
    sets = [_set_of(t) for t in texts]
    return {
        "n_shingles": [len(s) for s in sets],
        "fingerprint": [_fingerprint(s) for s in sets],
        "sketch": [s[:retained] for s in sets],
    }


def _full_sets(texts: list[str | None]) -> dict[str, list]:
    sets = [_set_of(t) for t in texts]
    return {"fingerprint": [_fingerprint(s) for s in sets], "shingles": sets, "bits": [_bit_map(s) for s in sets]}


def _least_shared(retained: int) -> int:
    """Common values that two sketches of linked texts have at least, if either is cut off."""
    return int(retained * SIMILARITY / 100 - 5.5 * np.sqrt(retained * SIMILARITY * (100 - SIMILARITY)) / 100)


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of these ids (a single column). Rows with texts or hashes are long, so they stay where they are if the ids are few."""
    few = ids.limit(_SENT_IDS + 1).count() <= _SENT_IDS
    return rows.join(F.broadcast(ids) if few else ids, ids.columns, "left_semi")


def _meeting(sketches: DataFrame, classes: DataFrame, retained: int) -> DataFrame:
    """``id`` of the ``classes`` that share enough of their smallest hashes with others.

    Of two whole sets in the same order, the first common value stands early
    in both, as enough others must follow it.
    """
    cut_off = F.col("n") > retained
    whole = F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100) + 1
    # A whole set may be linked with one that is cut off, and then shows at least as many values.
    leading = F.when(cut_off, F.lit(_SMALLEST)).when(100 * F.col("n") > SIMILARITY * retained, F.greatest(whole, F.lit(_SMALLEST)))
    least = F.when(cut_off, F.lit(_LEAST_MET)).otherwise(F.lit(1))
    first = sketches.select("id", least.alias("least"), F.slice("sketch", F.lit(1), F.coalesce(leading, whole).cast("int")).alias("first"))
    # An inner join, as a semi-join would be made before the sketches are shortened.
    smallest = first.join(classes.select("id"), "id").select("id", "least", F.explode("first").alias("value"))
    shared = smallest.groupBy("value").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1).select("value")
    met = smallest.join(shared, "value", "left_semi").groupBy("id", "least").count()
    return met.where(F.col("count") >= F.col("least")).select("id")


def _listed(classes: DataFrame, retained: int) -> DataFrame:
    """The rarest retained hashes of each class that overlaps enough with others: (``id``, ``n``, ``value``, ``at``)."""
    least_shared = F.lit(_least_shared(retained))
    values = classes.select("id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)
    whole = F.ceil(F.col("n") * SIMILARITY / 100)
    needed = (
        F.when(F.col("n") > F.col("held"), least_shared)
        # A linked text can be longer than a sketch, so that some of what both have is cut off there.
        .when(100 * F.col("n") > SIMILARITY * retained, F.least(least_shared, whole))
        .otherwise(whole)
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("times", "value")))  # at most the retained values of a class
    return (
        values.join(shared, "value")
        .groupBy("id")
        .agg(by_rarity.alias("values"))
        .join(classes.select("id", "n", F.least("n", F.lit(retained)).alias("held")), "id")
        .where(F.size("values") >= needed)
        # Values that no other class has come first in the order and are not listed.
        .withColumn("private", F.col("held") - F.size("values"))
        .withColumn("listed", F.col("held") - needed + 1 - F.col("private"))
        .where(F.col("listed") > 0)
        .select("id", "n", "private", F.posexplode(F.slice("values", F.lit(1), F.col("listed").cast("int"))).alias("at", "entry"))
        .select("id", "n", F.col("entry.value").alias("value"), (F.col("at") + F.col("private")).alias("at"))
    )


def _similar_sizes(a: Column, b: Column) -> Column:
    return (100 * F.least(a, b)) >= (SIMILARITY * F.greatest(a, b))


def _can_overlap(retained: int) -> Column:
    """Whether two whole sets can share enough, if the value at hand is the first that they share.

    Linked sets share at least s / (1 + s) of their sizes' sum, and what they
    share lies at or behind the first common value in both orders.
    """
    left = F.least(F.col("n") - F.col("at"), F.col("n_") - F.col("at_"))
    enough = (100 + SIMILARITY) * left >= SIMILARITY * (F.col("n") + F.col("n_"))
    return enough | (F.greatest("n", "n_") > retained)


def _common_sizes(sets: DataFrame) -> DataFrame:
    """How many shingles of each whole set at least one of the others has too, as (``id``, ``common``)."""
    values = sets.select("id", F.explode("shingles").alias("value"))
    own = values.groupBy("value").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("id")).where("times = 1")
    private = own.groupBy("id").agg(F.count(F.lit(1)).alias("alone"))
    return sets.select("id", F.size("shingles").alias("size")).join(private, "id", "left").select(
        "id", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common")
    )


def _only_in(a: Column, b: Column) -> Column:
    """Cells that are taken in one bit map and free in the other: as many shingles at least are in the first set alone."""
    taken = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
    return F.aggregate(taken, F.lit(0), lambda total, n: total + n)


def _likely(pairs: DataFrame, sets: DataFrame, exact: bool) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that may be linked, by bit maps and the smallest hashes of their union."""
    marks = sets.select("id", F.struct(F.slice("shingles", 1, _ESTIMATED).alias("few"), "bits", F.size("shingles").alias("n")))
    both = pairs.join(marks.toDF("a", "mark_a"), "a").join(marks.toDF("b", "mark_b"), "b")
    if not exact:
        lowest = F.slice(F.array_sort(F.array_union("mark_a.few", "mark_b.few")), 1, _ESTIMATED)
        common = F.size(F.array_intersect(lowest, F.array_intersect("mark_a.few", "mark_b.few")))
        both = both.where(common >= F.lit(_LEAST_ESTIMATE) * F.size(lowest))
    # With c common shingles and d others, a link needs (100 - SIMILARITY) * c >= SIMILARITY * d.
    common_at_most = F.least(F.col("mark_a.n") - F.col("only_a"), F.col("mark_b.n") - F.col("only_b"))
    return (
        both.withColumn("only_a", _only_in(F.col("mark_a.bits"), F.col("mark_b.bits")))
        .withColumn("only_b", _only_in(F.col("mark_b.bits"), F.col("mark_a.bits")))
        .where((100 - SIMILARITY) * common_at_most >= SIMILARITY * (F.col("only_a") + F.col("only_b")))
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are linked, decided on full sets."""
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
        .where(100 * F.col("both") >= SIMILARITY * (F.col("sizes") - F.col("both")))
        .select("a", "b")
    )


def _around_centres(labels: DataFrame, nearest: DataFrame) -> DataFrame:
    """Members of large groups that are not linked throughout, as (``id``, ``label``, ``centre``).

    A class that is linked with nothing yet belongs to the group of the centre
    (``b`` in ``nearest``) that it was held against.
    """
    alone = labels.groupBy("label").count().where("count = 1").select("label")
    moved = (
        labels.join(alone, "label", "left_semi")
        .join(nearest.select(F.col("a").alias("id"), "b"), "id")
        .join(labels.select(F.col("id").alias("b"), F.col("label").alias("centre")), "b")
        .select("id", "centre")
    )
    members = labels.join(moved, "id", "left").select("id", "label", F.coalesce("centre", "label").alias("centre"))
    sizes = members.groupBy("centre").agg(F.count(F.lit(1)).alias("size"), F.count_if(F.col("label") != F.col("centre")).alias("apart"))
    return members.join(sizes.where((F.col("size") >= _CROWDED) & (F.col("apart") > 0)).select("centre"), "centre", "left_semi")


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """How each member's whole set differs from that of its ``centre``: ``differing`` has the shingles that only one of the two has.

    Two sets that differ in d shingles are linked if (100 + SIMILARITY) * d is at
    most (100 - SIMILARITY) times the sum of their sizes. ``excess`` is a
    member's part in this, ``linked`` says whether it holds for the centre.
    """
    whole = sets.select("id", "shingles")
    both = members.join(whole, "id").join(whole.toDF("centre", "of_centre"), "centre")
    differing = F.concat(F.array_except("shingles", "of_centre"), F.array_except("of_centre", "shingles"))
    size, centre_size = F.size("shingles").cast("long"), F.size("of_centre").cast("long")
    return (
        both.select("id", "label", "centre", differing.alias("differing"), size.alias("n"), centre_size.alias("n_centre"))
        .withColumn("excess", (100 + SIMILARITY) * F.size("differing").cast("long") - (100 - SIMILARITY) * F.col("n"))
        .withColumn("linked", F.col("excess") <= (100 - SIMILARITY) * F.col("n_centre"))
        .select("id", "centre", "differing", "excess", "linked", (~F.col("linked") & (F.col("label") != F.col("centre"))).alias("apart"))
    )


def _alike_around_centres(differences: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) around one centre that may be linked, at least one of them ``apart`` from it.

    Two members differ in what only one of them has among its differences. So
    linked ones have at least (excess + excess) / (2 * (100 + SIMILARITY))
    differences in common, which is above 0 if one of them is not linked with the
    centre. Hence one of a member's rarest differences is also one of the other's.
    """
    values = differences.select("centre", "id", "apart", "excess", F.explode("differing").alias("value"))
    held = values.groupBy("centre", "value").agg(F.count(F.lit(1)).alias("times"), F.count_if("apart").alias("times_apart"))
    by_rarity = F.sort_array(F.collect_list(F.struct("times_apart", "value")))  # at most the differences of a class
    shared = saved(
        values.join(held.where((F.col("times") > 1) & (F.col("times_apart") > 0)), ["centre", "value"])
        .groupBy("centre", "id", "apart", "excess")
        .agg(by_rarity.alias("values")),
        "differences",
    )
    apart = shared.where("apart").select(
        "centre", F.col("id").alias("id_"), F.col("excess").alias("excess_"), F.size("values").alias("held_"), F.explode("values.value").alias("value")
    )
    least = shared.where("apart").groupBy("centre").agg(F.min("excess").alias("least"))
    # What only the member itself has among those apart cannot be shared with one of them.
    others = F.filter("values", lambda v: v["times_apart"] > F.col("apart").cast("int"))
    share = 2 * (100 + SIMILARITY)
    rarest = (
        shared.join(least, "centre")
        .select("centre", "id", "apart", "excess", others.alias("values"), F.ceil((F.col("excess") + F.col("least")) / share).alias("needed"))
        .withColumn("held", F.size("values"))
        .withColumn("values", F.slice("values", F.lit(1), F.greatest(F.lit(0), F.col("held") - F.col("needed") + 1).cast("int")))
        .select("centre", "id", "apart", "excess", "held", F.posexplode("values.value").alias("at", "value"))
    )
    return (
        rarest.join(apart, ["centre", "value"])
        .where(~F.col("apart") | (F.col("id") < F.col("id_")))
        .where(share * F.least(F.col("held") - F.col("at"), F.col("held_")) >= F.col("excess") + F.col("excess_"))
        .select(F.least("id", "id_").alias("a"), F.greatest("id", "id_").alias("b"))
    )


def _follow(labels: DataFrame) -> DataFrame:
    """Replace each label by the label of the class it names."""
    onward = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
    return labels.join(onward, "label", "left").select("id", F.coalesce("next", "label").alias("label"))


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id, as (``id``, ``label``).

    Every round takes over the least label among the neighbours and then
    follows labels to where they lead, so long chains take few rounds.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        nearest = labels.join(near, "id").select("id", F.least("label", "near").alias("label"))
        after = saved(_follow(nearest), "labels")
        if after.join(labels.toDF("id", "before"), "id").where(F.col("label") < F.col("before")).isEmpty():
            return after
        labels = after


def group_near_duplicates(docs: DataFrame, exact: bool = False) -> DataFrame:
    """Group documents that share at least 75 % of their distinct 5-word shingles, directly or through others.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and
    ``kept`` (true for that document). A text of fewer words is one shingle;
    null texts and texts without words are linked with nothing. Rows that
    share a ``doc_id`` are versions of one document: their groups become one.
    Rows without ``doc_id`` stand alone, with a null ``component_id``, and are kept.

    ``exact`` compares whole sets from the start, which rules out any sampling
    error and moves more data for long texts.
    """
    retained = _ALL if exact else RETAINED
    texts = identified_texts(docs)
    schema = "n_shingles long, fingerprint binary, sketch array<long>"
    signed = saved(
        map_texts(texts, lambda t: _signatures(t, retained), schema, dropped=("text",)).withColumn("id", F.monotonically_increasing_id()), "sketches"
    )
    known = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Each distinct set of shingles is a class, represented by its smallest document.
    copies = saved(
        known.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "id")).alias("first")).select("fingerprint", "first.*"), "classes"
    )
    sketches = known.select("id", F.col("n_shingles").alias("n"), "sketch")
    meeting = saved(_meeting(sketches, copies, retained), "meeting-classes")
    listed = saved(_listed(_among(sketches, meeting), retained), "inverted-lists")
    suspects = saved(copies.join(listed.select("id").distinct(), "id", "left_semi"), "suspects")
    again = _among(texts, suspects.select("doc_id").distinct())
    full = map_texts(again, _full_sets, "fingerprint binary, shingles array<long>, bits array<long>", dropped=("text",))
    found = full.join(suspects, ["doc_id", "fingerprint"]).dropDuplicates(["doc_id", "fingerprint"])
    sets = saved(found.select("id", "shingles", "bits"), "shingle-sets")

    # Each class against the centre that it meets in most lists. A list's centre is the class with the fewest rarer values.
    centres = listed.groupBy("value").agg(F.min_by(F.struct("id", "n"), F.struct("at", "id")).alias("centre"))
    met = listed.join(centres, "value").where((F.col("id") != F.col("centre.id")) & _similar_sizes(F.col("n"), F.col("centre.n")))
    nearest = saved(
        met.groupBy(F.col("id").alias("a"), F.col("centre.id").alias("b"))
        .count()
        .groupBy("a")
        .agg(F.max_by("b", F.struct("count", "b")).alias("b")),
        "nearest-centres",
    )
    first = saved(_confirmed(_likely(nearest, sets, exact), sets), "links-to-centres")
    joined = suspects.select("id").join(first.toDF("id", "label"), "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    labels = saved(_follow(_follow(joined)), "first-labels")

    # What is still apart in large groups: by the differences from the centre.
    around = saved(_around_centres(labels, nearest), "large-groups")
    differences = saved(_differences(around, sets), "differences-from-centres")
    direct = differences.where(F.col("linked") & (F.col("id") != F.col("centre"))).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    alike = _alike_around_centres(differences)

    # What is still apart within a list: members outside its largest part, against all the others. A large group is one part.
    grouped_by_now = labels.join(around.select("id", "centre"), "id", "left").select("id", F.coalesce("centre", "label").alias("label"))
    apart = listed.join(grouped_by_now, "id")
    parts = apart.groupBy("value", "label").count()
    largest = parts.groupBy("value").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count(F.lit(1)).alias("parts"))
    parted = saved(apart.join(largest.where(F.col("parts") > 1), "value"), "lists-in-parts")
    # Shingles that nobody else in these lists has count against every link; this is known from whole sets, without sampling error.
    common = _common_sizes(_among(sets, parted.select("id").distinct()))
    split = saved(parted.join(common, "id").where(100 * F.col("common") >= SIMILARITY * F.col("n")), "lists-with-common-sizes")
    outside = split.where(F.col("label") != F.col("main")).select(
        "value", *[F.col(c).alias(f"{c}_") for c in ("id", "n", "at", "label", "common")]
    )
    others = (
        outside.join(split, "value")
        .where((F.col("label") != F.col("label_")) & _similar_sizes(F.col("n"), F.col("n_")) & _can_overlap(retained))
        .where((100 + SIMILARITY) * F.least("common", "common_") >= SIMILARITY * (F.col("n") + F.col("n_")))
        .where((F.col("label") == F.col("main")) | (F.col("id_") < F.col("id")))
        .select(F.least("id", "id_").alias("a"), F.greatest("id", "id_").alias("b"))
    )
    others = others.union(alike).distinct()
    second = _confirmed(_likely(others, sets, exact), sets)

    # From classes back to documents: a document belongs to the group of its class.
    names = copies.select("id", "doc_id")
    links = (
        first.union(direct)
        .union(second)
        .join(names.toDF("a", "doc_a"), "a")
        .join(names.toDF("b", "doc_b"), "b")
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))
    )
    to_class = copies.select("fingerprint", F.col("doc_id").alias("class_id"))
    members = known.select("doc_id", "fingerprint").join(to_class, "fingerprint").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    versions = members.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where(F.col("low") < F.col("high"))
    several = members.join(versions.select("a"), "a", "left_semi")  # only an id with several texts links classes by itself
    grouped = components(links.union(several).where(F.col("a") != F.col("b"))).toDF("class_id", "label")
    own = signed.select("doc_id", "n_shingles", "fingerprint").join(to_class, "fingerprint", "left").join(grouped, "class_id", "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "class_id", "doc_id"))
    return own.select("doc_id", "n_shingles", group.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, folder))
