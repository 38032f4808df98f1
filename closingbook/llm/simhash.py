"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from closingbook.llm.components import components
from closingbook.llm.shared import map_texts, stored

BITS = 64
#: Rows of one bucket that are compared pair by pair; larger buckets are linked through midpoints.
PAIRWISE = 64


def fingerprint(text: str, width: int = 3, seed: int = 42) -> int:
    """Bits that are set in more than half of the XXH64 hashes of the text's word shingles.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer than ``width`` words
    is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, seed) for s in map(b" ".join, shingles)])
    n, counts = len(hashes) // 8, np.zeros(BITS)
    for start in range(0, len(hashes), 1 << 19):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)[start:start + (1 << 19)]).reshape(-1, BITS)
        counts += np.ones(len(bits), np.float32) @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int, seed: int = 42, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) for every row of ``docs``."""
    def run(texts: list[str], _) -> list[pa.Array]:
        values = np.array([fingerprint(t, width, seed) for t in texts], np.uint64)
        return [pa.array(values.view(np.int64))]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set."""
    def run(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float64)
            both, n = both + bits.T @ bits, n + len(bits)
        i, j = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(i, -1)), pa.array(np.append(j, -1)), pa.array(np.append(both, n))], names=["i", "j", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n"))
    both, n = np.zeros((BITS, BITS)), 0
    for i, j, value in sums.collect():
        if i < 0:
            n = int(value)
        else:
            both[i, j] = value
    return n, both


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to equally large parts so that correlated bits meet in one part.

    Bits that agree with each other tell little apart; kept together they cost one part its power
    to select, instead of weakening every part.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        size = -(-len(free) // left)
        group = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def mask_of(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def allocate(costs: list[list[float]], distance: int) -> list[int]:
    """Per-part thresholds that sum to ``distance - parts + 1`` at the least total cost.

    ``costs[i][t + 1]`` is the estimated work of finding all values within ``t`` bits in part i; -1 skips
    the part. By the general pigeonhole principle two values within ``distance`` bits agree within
    the threshold in at least one part.
    """
    best = {0: (0.0, [])}
    for part in costs:
        best_next: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                key = total + t
                if key not in best_next or cost + more < best_next[key][0]:
                    best_next[key] = (cost + more, [*chosen, t])
        best = best_next
    return best[distance - len(costs) + 1][1]


def _within(bits: list[int], radius: int) -> list[int]:
    return [mask_of(c) for r in range(radius + 1) for c in combinations(bits, r)]


def _keyed(prints: DataFrame, groups: list[list[int]], thresholds: list[int]) -> DataFrame:
    """One row per fingerprint, part and probed value; ``own`` marks the value that the fingerprint has."""
    value, rows = F.col("fingerprint"), []
    for part, (bits, radius) in enumerate(zip(groups, thresholds)):
        own = value.bitwiseAND(F.lit(mask_of(bits)))
        rows += [F.struct(F.lit(part).alias("part"), own.bitwiseXOR(F.lit(flip)).alias("value"),
                          F.lit(flip == 0).alias("own")) for flip in (_within(bits, radius) if radius >= 0 else [])]
    return prints.select("fingerprint", F.explode(F.array(*rows)).alias("k")).select("fingerprint", "k.*")


def _close_pairs(members: Column, distance: int) -> Column:
    """Pairs within ``distance`` bits among an array of fingerprints of bounded length."""
    def partners(x, i):
        later = F.filter(F.slice(members, i + 2, F.size(members)),
                         lambda y: F.bit_count(x.bitwiseXOR(y)) <= distance)
        return F.transform(later, lambda y: F.struct(x.alias("a"), y.alias("b")))
    return F.flatten(F.transform(members, partners))


def _pairs(groups: DataFrame, distance: int) -> DataFrame:
    """Close pairs within each group of ``members``."""
    return groups.select(F.explode(_close_pairs(F.col("members"), distance)).alias("p")).select("p.a", "p.b")


def close_links(prints: DataFrame, distance: int, parts: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    The bits are dealt into parts, each part gets its own threshold, and values that agree within it are
    probed and verified. Where more than PAIRWISE rows share a value, their fingerprints are linked
    through midpoints instead: two values within d bits have a common value at most ceil(d / 2) bits
    from both, and few values lie that close to any one, so no group grows with the input.
    """
    n, both = bit_statistics(prints)
    groups = group_bits(n, both, parts)
    exact = _keyed(prints, groups, [0] * parts).groupBy("part", "value").count()
    same = dict(exact.groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2)).collect())
    share = np.diag(both) / max(n, 1)
    costs = []
    for part, bits in enumerate(groups):
        near = np.array([1.0])  # probabilities of 0, 1, ... differing bits, taken as independent
        for b in bits:
            differs = 2 * share[b] * (1 - share[b])
            near = np.convolve(near, [1 - differs, differs])[:distance + 1]
        within = np.cumsum(near) / max(near[0], 1e-12)
        costs.append([0.0, *(same.get(part, 0) * within[t] + n * len(_within(bits, t)) for t in range(distance + 1))])
    keyed = _keyed(prints, groups, allocate(costs, distance))
    shared_values = stored(keyed.groupBy("part", "value").agg(F.count("*").alias("n"), F.bool_or("own").alias("known"))
                           .filter("n > 1 and known"))
    met = stored(keyed.join(shared_values, ["part", "value"])
                 .select("part", "value", "fingerprint", (F.col("n") > PAIRWISE).alias("crowded")))
    small = met.filter("not crowded").groupBy("part", "value").agg(F.collect_set("fingerprint").alias("members"))
    reach = F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in _within(list(range(BITS)), -(-distance // 2))))
    middle = (met.filter("crowded").select("fingerprint").distinct()
              .select("fingerprint", F.explode(reach).alias("middle"))
              .groupBy("middle").agg(F.collect_set("fingerprint").alias("members")))
    return _pairs(small, distance).unionByName(_pairs(middle.filter(F.size("members") > 1), distance))


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row: the fingerprint as 16 hex digits and the
    smallest doc_id of the group, the document itself included. Null and blank texts have fingerprint 0
    and are linked like any other. Repeated rows stay repeated; rows with a null doc_id get the
    smallest id of their group, or null if it has none. Extra columns are ignored.
    """
    prints = stored(fingerprints(docs, width, id_col=id_col, text_col=text_col))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    linked = components(close_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    lowest = stored(distinct.join(linked, "fingerprint").groupBy("root").agg(F.min("first").alias("component")))
    copies = distinct.filter("n > 1").join(linked, "fingerprint", "left_anti")
    named = stored(linked.join(lowest, "root").select("fingerprint", "component").unionByName(
        copies.select("fingerprint", F.col("first").alias("component"))))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"))
