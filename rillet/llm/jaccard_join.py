"""Exact Jaccard similarity join on word shingles, as connected components.

The search follows adaptive multi-match prefix filtering (Wang, Li and Feng,
2012). All shingles have one global order, rare ones first. Documents similar
enough to link share at least m shingles within the first n - o + m of each,
where n is a document's shingle count and o the overlap that it needs. Every
document picks its own m by the estimated cost of its candidates: a longer
prefix, more matches asked for, fewer pairs to verify.

Candidates are gathered into groups, and the groups are compared exactly, whole
set against whole set, in blocks of bounded size. Only the links that join a
group together leave a block, so a group of thousands of near copies never
becomes millions of pairs. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components, saved
from rillet.llm.frequent import most_frequent
from rillet.llm.shingles import distinct, mix, shingle_rows

#: Shingles in more documents than this are common: they come last in the
#: global order, and documents that share one are candidates as a group.
COMMON = 64
#: Most common shingles that are sent to the executors (16 bytes each). The
#: order only steers the search, so the result does not depend on this.
MOST_COMMON = 200_000
MOST_MATCHES = 4
#: Cost of verifying a candidate, in looked-up prefix entries.
VERIFY_COST = 4
#: A block of a group holds about so many shingles and documents.
BLOCK_SHINGLES = 400_000
BLOCK_DOCS = 1000
#: Base-2 logarithm of the most rows, of 64 bits each, of a filter on ids.
FILTER_ROWS = 20


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def prefix_length(n: int, percent: int) -> int:
    """Shingles of which a linked document shares at least one."""
    return n - -(-n * percent // 100) + 1


def _sets(width: int):
    @F.arrow_udf("struct<n: bigint, node: bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        found = [distinct(s) for s in shingle_rows(texts, width)]
        return pa.array([{"n": len(s), "node": set_digest(s)} for s in found], pa.struct([("n", pa.int64()), ("node", pa.int64())]))

    return sets


def common_shingles(docs: DataFrame, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found most often near the front of documents' sets, and
    their counts, sorted by shingle."""

    @F.arrow_udf("array<bigint>")
    def front(texts: pa.Array) -> pa.Array:
        sets = [distinct(s) for s in shingle_rows(texts, width)]
        return pa.array([s[: prefix_length(len(s), percent) * 3 // 2 + 8].view(np.int64) for s in sets], pa.list_(pa.int64()))

    counts = docs.select(F.explode(front("text")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    top = most_frequent(saved(counts.where(F.col("n") > COMMON), "common-shingles"), MOST_COMMON).toArrow()
    shingles = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy()[order]


def document_prefix(shingles: np.ndarray, percent: int, common: np.ndarray, counts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Of a sorted set: the number of matches it asks for, its prefix in the
    global order, and how many documents hold each of these (1: few)."""
    n = len(shingles)
    if not n or n * 100 // percent == n == n - prefix_length(n, percent) + 1:
        return 1, shingles[:0], counts[:0]  # only an equal set could link
    held = np.ones(n, np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        held = np.where(common[place] == shingles, counts[place], 1)
    order = np.lexsort((shingles, held))
    shortest = prefix_length(n, percent)
    matches = np.arange(1, min(MOST_MATCHES, n - shortest + 1) + 1)
    lookups = np.cumsum(held[order])[shortest + matches - 2]
    best = int(matches[np.argmin(lookups + VERIFY_COST * lookups / matches)])
    order = order[: shortest + best - 1]
    return best, shingles[order], held[order]


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links `a, b` between the nodes of documents that may be similar. A
    common shingle is a node of its own, linked with all that share it."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width, percent))
    kind = pa.struct([("shingle", pa.int64()), ("part", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("matches", pa.int64())])

    @F.arrow_udf("array<struct<shingle: bigint, part: bigint, node: bigint, n: bigint, matches: bigint>>")
    def prefixes(texts: pa.Array) -> pa.Array:
        columns = [[] for _ in kind]
        lengths = [0]
        for row in shingle_rows(texts, width):
            shingles = distinct(row)
            matches, prefix, held = document_prefix(shingles, percent, *common.value)
            node = set_digest(shingles)
            parts = np.where(held > COMMON, node % (held // COMMON + 1), -1)
            lengths.append(lengths[-1] + len(prefix))
            one = np.ones(len(prefix), np.int64)
            for column, values in zip(columns, (prefix.view(np.int64), parts, one * node, one * len(shingles), one * matches), strict=True):
                column.append(values)
        arrays = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64)) for c in columns]
        return pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.StructArray.from_arrays(arrays, fields=list(kind)))

    def links(batches):
        for batch in batches:
            found = [np.zeros((0, 3), np.int64)]
            for shingle, part, members in zip(batch["shingle"], batch["part"], batch["members"], strict=True):
                node, n, matches = np.array([tuple(m.values()) if isinstance(m, dict) else tuple(m) for m in members], np.int64).T
                if part >= 0 or len(node) > 4 * COMMON:
                    found.append(np.stack([node, np.full(len(node), shingle), np.ones(len(node), np.int64)], axis=1))
                    continue
                i, j = np.triu_indices(len(node), 1)
                near = np.minimum(n[i], n[j]) * 100 >= percent * np.maximum(n[i], n[j])
                i, j = i[near], j[near]
                found.append(np.stack([np.maximum(node[i], node[j]), np.minimum(node[i], node[j]), np.minimum(matches[i], matches[j])], axis=1))
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b", "matches"])

    buckets = (
        docs.select(F.inline(prefixes("text")))
        .groupBy("shingle", "part")
        .agg(F.collect_set(F.struct("node", "n", "matches")).alias("members"))
        .where((F.size("members") > 1) | (F.col("part") >= 0))
    )
    pairs = buckets.mapInPandas(links, "a long, b long, matches long")
    return pairs.groupBy("a", "b", "matches").count().where("count >= matches").select("a", "b")


def _with_filter_bit(rows: DataFrame) -> DataFrame:
    """Add the place of each doc_id in a filter: the row `_at` and one bit."""
    place = F.xxhash64("doc_id")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    return rows.withColumns({"_at": F.shiftrightunsigned(place, 64 - FILTER_ROWS), "_bit": bit})


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """`docs` joined to `members` on doc_id. A filter on the members' ids, of
    bounded size and therefore broadcast, first drops most other documents, so
    that their texts are not shuffled. Past some hundred million members it
    lets nearly all pass, and the join alone decides, as it always does."""
    held = _with_filter_bit(members.select("doc_id")).groupBy("_at").agg(F.bit_or("_bit").alias("_held"))
    likely = _with_filter_bit(docs).join(F.broadcast(held), "_at").where(F.col("_held").bitwiseAND(F.col("_bit")) != 0)
    return likely.drop("_at", "_bit", "_held").join(members, "doc_id")


def _compare(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """The links of one pair of blocks (or within one): each node with
        the smallest it is joined to here, and its number of linked rows."""
        block = block.drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        node, own, copies = (block[c].to_numpy() for c in ("node", "block", "copies"))
        n = np.array([len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), n)
        shared = count[column] > 1
        column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        both = np.zeros((len(sets), len(sets)))  # exact, as the parts of at most 1,024 are
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
            a, b = np.searchsorted(column, [first, first + 1024])
            part = np.zeros((len(sets), 1024), np.float32)
            part[row[a:b], column[a:b] - first] = 1
            both += part @ part.T
        linked = both * (100 + percent) >= percent * (n[:, None] + n)
        np.fill_diagonal(linked, False)
        if len(set(own)) > 1:
            linked &= own[:, None] != own
        root = node.copy()
        while len(root):
            lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"node": node, "root": root, "links": linked @ copies})

    return compare


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): `doc_id, n_shingles, component_id,
    n_links`.

    Two rows link when the Jaccard similarity of their sets of `width`-word
    shingles is at least `percent` in a hundred. `component_id` is the smallest
    doc_id that links lead to, the row's own included; `n_links` is the number
    of other rows linked directly. A null text or one without words has no
    shingles and links with nothing. Rows that repeat link with each other.
    """
    docs = docs.select("doc_id", "text")
    rows = saved(docs.select("doc_id", _sets(width)("text").alias("set")).select("doc_id", "set.*"), "shingle-sets")
    nodes = rows.where("n > 0").groupBy("node", "n").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    grouped = connected_components(candidate_links(docs, width, percent))
    grouped = grouped.unionByName(grouped.select("root").distinct().select(F.col("root").alias("node"), "root"))
    members = saved(nodes.join(grouped, "node"), "candidates")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCS)).cast("int").alias("blocks"),
        F.count(F.lit(1)).alias("size"),
    )
    members = members.join(blocks.where("size > 1"), "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([distinct(s).tobytes() for s in shingle_rows(texts, width)], pa.binary())

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    compared = (
        texts_of(docs, members)
        .select("root", "node", "block", "blocks", "copies", packed("text").alias("shingles"))
        .select("root", "node", "block", "copies", "shingles", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("root", "low", "high")
        .applyInPandas(_compare(percent), "node long, root long, links long")
    )
    compared = saved(compared, "compared")
    joined = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.join(links, "node", "left").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = found.join(first, "root").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.join(found, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy components of all documents: three-word shingles, Jaccard
    similarity of at least 0.9."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), 3, 90)
