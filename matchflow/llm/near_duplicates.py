"""Groups of near-duplicate documents.

1. Each text becomes a set of five-word shingles, kept as its size, a digest and SetSketch registers.
   Texts with equal sets are one class from here on, so exact copies cost nothing more.
2. Bands of registers put similar classes into common buckets. Within a bucket, the likelihood of two
   sketches tells whether their sets can be similar enough. That gives families.
3. Pairs that led to a family, one for each text, are confirmed on the full shingle sets of the texts. Mostly they connect the whole
   family, and it is done. Only families that fall apart are searched again, all members by full sets.

Large buckets and families are dealt out in blocks, and each pair of blocks is searched in one task. A search
follows links outwards from one member and compares with members not reached yet, so a group of
copies costs about one comparison each, and yields one row for each member, not for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import ready_for_texts, split_by_keys, stored
from matchflow.llm.shingles import REGISTERS, likely_similar, mixed, registers, shingle_set
from matchflow.sources.tables import read_table

#: Documents are linked from this many hundredths of common shingles on.
SIMILAR_PERCENT = 75
#: Bands of three miss about one in ten thousand million links.
BAND_REGISTERS = 3
#: Over six standard deviations below the similarity asked for: of a thousand million links, the estimate hides about one.
LIKELY = 0.5
BUCKET_BLOCK = 8192
FAMILY_BLOCK = 1024
#: A text is compared with at most about so many others in one task.
PARTNERS = 1024

SKETCH = "struct<n_shingles:bigint,digest:binary,registers:binary>"


def sketch_texts(texts: pa.Array) -> pa.Array:
    sizes, digests, sketches = [], [], []
    for value in texts.cast(pa.binary()):
        shingles = shingle_set(value.as_py() or b"")
        sizes.append(len(shingles))
        digests.append(np.array([len(shingles), shingles.sum(dtype=np.uint64), mixed(shingles + np.uint64(1)).sum(dtype=np.uint64)], np.uint64).tobytes())
        sketches.append(registers(shingles).tobytes() if len(shingles) else None)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                                      ["n_shingles", "digest", "registers"])


def band_keys(sketches: pa.Array) -> pa.Array:
    used = REGISTERS // BAND_REGISTERS * BAND_REGISTERS
    table = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, REGISTERS)[:, :used]
    table = table.reshape(len(sketches), -1, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(table.shape[1], dtype=np.uint64), table.shape[:2])
    for k in range(BAND_REGISTERS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, :, k])
    offsets = np.arange(len(sketches) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64).ravel()))


def in_blocks(rows: DataFrame, group: str, key: list[str], block: int) -> DataFrame:
    """`rows` of groups with at least two members, with columns block_a and block_b. Members of a group
    are dealt into blocks of about `block`, and each goes to every pair of blocks that has its own."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / block)
    dealt = rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(*key), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    return dealt.withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")}).drop("members", "own", "other")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group of a partition that is sorted by `keys`."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        columns = [table[key].to_numpy() for key in keys]
        cuts = (np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist()
        if waiting and any(waiting[-1][key][0].as_py() != table[key][0].as_py() for key in keys):
            yield pa.concat_tables(waiting)
            waiting = []
        for start, end in zip([0, *cuts], [*cuts, len(table)], strict=True):
            waiting.append(table.slice(start, end - start))
            if end < len(table):
                yield pa.concat_tables(waiting)
                waiting = []
    if waiting:
        yield pa.concat_tables(waiting)


def reached(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of `count` members the linked member that it was first reached from; itself where a search
    starts. `linked` compares one member with several."""
    before, left = np.arange(count), np.arange(count)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            hit = linked(one, left)
            before[left[hit]] = one
            waiting += left[hit].tolist()
            left = left[~hit]
    return before


def likely_links(sketches: np.ndarray, sizes: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    near = 100 * np.minimum(sizes[one], sizes[others]) >= SIMILAR_PERCENT * np.maximum(sizes[one], sizes[others])
    at = np.flatnonzero(near)
    near[at] = likely_similar(sketches[one], sketches[others[at]], int(sizes[one]), sizes[others[at]], LIKELY)
    return near


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= SIMILAR_PERCENT * (len(one) + len(other) - both)


def _edges(groups: Iterator[pa.Table], confirm: bool) -> Iterator[pa.RecordBatch]:
    """A link for each reached member of a group, by sketches or by full sets."""
    nodes, roots = [], []
    for table in groups:
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        order = np.argsort(ids)
        ids, sizes = ids[order], sizes[order]
        sketches = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)[order]
        sets = [shingle_set(text.encode()) for text in table["text"].take(order).to_pylist()] if confirm else []

        def linked(one: int, others: np.ndarray, sketches=sketches, sizes=sizes, sets=sets) -> np.ndarray:
            hit = likely_links(sketches, sizes, one, others)
            for at in np.flatnonzero(hit) if sets else ():
                hit[at] = similar(sets[one], sets[others[at]])
            return hit

        before = reached(len(ids), linked)
        moved = np.flatnonzero(before != np.arange(len(ids)))
        nodes.append(ids[moved])
        roots.append(ids[before[moved]])
        if len(nodes) >= 10_000:
            yield pa.record_batch([np.concatenate(nodes), np.concatenate(roots)], ["node", "root"])
            nodes, roots = [], []
    if nodes:
        yield pa.record_batch([np.concatenate(nodes), np.concatenate(roots)], ["node", "root"])


def links(members: DataFrame, content: DataFrame, group: str, block: int, confirm: bool) -> DataFrame:
    """Links within the groups of `members` (doc_id, group). The wide `content` (doc_id and what is compared) joins
    them once they are dealt out."""
    keys = [group, "block_a", "block_b"]
    dealt = in_blocks(members, group, ["doc_id"], block).join(content, "doc_id").repartition(*keys).sortWithinPartitions(*keys)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _edges(whole_groups(batches, keys), confirm)

    return dealt.mapInArrow(search, "node bigint, root bigint").distinct()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that are linked, of rows sorted so that each root's text (without a node) comes before its nodes' texts."""
    root_set = np.zeros(0, np.uint64)
    for batch in batches:
        nodes, roots = batch.column("node").to_pylist(), batch.column("root").to_pylist()
        hits = []
        for at, text in enumerate(batch.column("text").cast(pa.binary())):
            shingles = shingle_set(text.as_py())
            if nodes[at] is None:
                root_set = shingles
            elif similar(root_set, shingles):
                hits.append(at)
        yield pa.record_batch([pa.array([nodes[at] for at in hits], pa.int64()), pa.array([roots[at] for at in hits], pa.int64())], ["node", "root"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (node, root) whose texts are linked by their full sets. `texts` has each doc_id once.

    A task holds one set at a time. A root with very many nodes is dealt out with `PARTNERS` of them to a task.
    """
    shares = pairs.groupBy("root").agg(F.ceil(F.count("*") / PARTNERS).alias("shares"))
    nodes = pairs.join(shares, "root").select(F.col("node").alias("doc_id"), "root", F.pmod(F.xxhash64("node"), "shares").alias("share"), "node")
    roots = shares.select(F.col("root").alias("doc_id"), "root", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), F.lit(None).cast("bigint").alias("node"))
    # Written first, so that Spark knows its size and needn't shuffle the texts to join a small one.
    rows = texts.join(stored(nodes.unionByName(roots), "pairs"), "doc_id")
    dealt = rows.repartition("root", "share").sortWithinPartitions("root", "share", F.col("node").asc_nulls_first())
    return dealt.select("node", "root", "text").mapInArrow(_confirm, "node bigint, root bigint")


def connected(edges: DataFrame) -> DataFrame:
    """One row (node, root) for every node of `edges` that isn't the smallest of its component.

    Alternates two steps until nothing changes: each node ties its larger neighbours to its smallest one,
    then its smaller neighbours and itself. The number of rounds grows with the logarithm of the size.
    """
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least, "node")
        edges = stored(tied.filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            least.select("node", "least")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of `buckets` (doc_id, bucket) whose bucket has other members too. Of buckets with equal members one
    is left: the others would lead to the same comparisons."""
    shared = stored(buckets.join(buckets.groupBy("bucket").count().filter("count > 1"), "bucket", "left_semi"), "shared-buckets")
    members = shared.groupBy("bucket").agg(
        F.count("*").alias("size"), *[F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"mix{k}") for k in range(2)])
    return shared.join(members.groupBy("size", "mix0", "mix1").agg(F.min("bucket").alias("bucket")), "bucket", "left_semi")


def texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each doc_id of `members`, the same in every call, and those of few others. All other texts stay where they are."""
    return split_by_keys(texts, members, "doc_id")[0].groupBy("doc_id").agg(F.min("text").alias("text"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of `documents` (doc_id, text).

    component_id is the smallest doc_id that links lead to. Texts without words link with nothing. Rows
    that repeat a doc_id count as one document; a row without doc_id stays alone.
    """
    ready_for_texts(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.select("doc_id", F.arrow_udf(sketch_texts, SKETCH)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "classes")
    buckets = classes.select("doc_id", F.explode(F.arrow_udf(band_keys, "array<bigint>")("registers")).alias("bucket"))
    likely = stored(links(shared_buckets(buckets), classes.drop("digest"), "bucket", BUCKET_BLOCK, confirm=False), "likely-links")
    families = connected(likely)
    members = stored(families.union(families.select(F.col("root").alias("node"), "root").distinct()).select(
        F.col("node").alias("doc_id"), F.col("root").alias("family")), "members")
    # One pair for each node nearly always spans the family, and sends each text to few tasks.
    spanning = likely.groupBy("node").agg(F.min("root").alias("root"))
    sure = stored(confirmed(spanning, texts_of(texts, members)), "sure-links")
    parts = members.join(connected(sure).select(F.col("node").alias("doc_id"), F.col("root").alias("part")), "doc_id", "left")
    apart = parts.groupBy("family").agg(F.min(F.coalesce("part", "doc_id")).alias("a"), F.max(F.coalesce("part", "doc_id")).alias("z")).where("a < z").select("family")
    again = stored(members.join(apart, "family", "left_semi"), "families-apart")
    content = texts_of(texts, again).join(classes.drop("digest"), "doc_id")
    roots = connected(sure.union(links(again, content, "family", FAMILY_BLOCK, confirm=True)))
    of_class = classes.select("digest", F.col("doc_id").alias("node")).join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    return sketches.join(of_class, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each group of near-duplicates, the one with the smallest doc_id.

    Of rows that repeat both doc_id and text one stays. A row without doc_id always stays.
    """
    groups = near_duplicate_groups(documents)
    marked = stored(groups.groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("rows")).filter("not stays or rows > 1"), "duplicates")
    # Most documents have no duplicate and needn't be shuffled to find that out.
    perhaps, single = split_by_keys(documents, marked, "doc_id")
    single = single.union(perhaps.join(marked, "doc_id", "left_anti").select(*documents.columns))
    staying = marked.filter("stays")
    repeated = split_by_keys(documents, staying, "doc_id")[0].join(staying, "doc_id", "left_semi").select(*documents.columns)
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every row of `documents`, and whether the row stays."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
