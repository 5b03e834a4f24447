"""Near-duplicate documents by SimHash, with links found through a pivot distance table.

Every distinct fingerprint gets its Hamming distances to a set of reference
fingerprints, the pivots.  Distances obey the triangle inequality: two fingerprints that
differ in d bits have no two pivot distances that differ by more than d.

The pivots are chosen so that the table can also be searched by equality.  Pivot 0 is a
fixed number; each other one differs from it in one segment of the bits only, so that
the difference between its distance and pivot 0's depends on that segment alone.  Two
linked fingerprints differ in at most ``bits`` segments.  With the segments in
``bits + 3`` bands, at least three bands have equal entries; fingerprints meet in buckets
of such entries.

Pairs of a bucket are discarded by their largest difference in the table, and the rest
are verified on the fingerprints.  A bucket of very many, such as the versions of one
template, is not paired: its members are linked through the fingerprints one bit away
from them, which finds the same components in linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from logsift.llm.components import connected_components
from logsift.llm.tables import free_names, stored
from logsift.sources.storage import run_folder

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE, BITS = 3, 2
#: Buckets up to this size are compared pair by pair.
PAIRED = 32
#: Pivot 0, and bits in a segment.
_FIRST, _WIDTH = 0x5A17_3C96_E4B8_0D2F, 2
_SEED = 42


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles.

    Letters A to Z count as lower case, words are parted by ASCII white space, and
    repeated shingles count each time.  A text of fewer words has one shingle, a text
    without words the fingerprint 0.
    """
    words = b" ".join((text or "").encode().lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(words))
    n = max(1, len(starts) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    total = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=True)
        hashes = np.array([xxh64_intdigest(words[a:b], _SEED) for a, b in part], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with column ``into``, the text's SimHash as a signed 64-bit integer."""
    names = [c for c in docs.columns if c != into]
    docs = docs.select(*names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle) for t in batch.column(names.index(text))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], names=[*names, into])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(into, T.LongType())]))


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _segments() -> list[int]:
    return [((1 << _WIDTH) - 1) << at for at in range(0, 64, _WIDTH)]


def pivot_distances(fingerprint: Column) -> Column:
    """The table's row for a fingerprint: its distances to all pivots."""
    pivots = [_FIRST, *(_FIRST ^ s for s in _segments())]
    return F.array(*(F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(p)))).cast("byte") for p in pivots))


def _buckets(distances: Column, bits: int) -> Column:
    """One hash per choice of three bands, from the entries of their segments."""
    entries = F.transform(F.slice(distances, 2, len(_segments())), lambda d: d - distances[0])
    edges = [len(_segments()) * b // (bits + 3) for b in range(bits + 4)]

    def keys(entries: Column) -> Column:
        bands = [F.slice(entries, a + 1, b - a) for a, b in zip(edges, edges[1:], strict=False)]
        return F.array(*(F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(bands, 3))))

    return F.transform(F.array(entries), keys)[0]


def fingerprint_links(fingerprints: DataFrame, bits: int = BITS, paired: int = PAIRED) -> DataFrame:
    """(a, b) links between the distinct numbers of column ``fingerprint``.

    Their components are those of all pairs with at most ``bits`` (0 to 2) differing
    bits.
    """
    if not 0 <= bits <= 2:
        raise ValueError("bits must be 0, 1 or 2")
    table = fingerprints.select("fingerprint").distinct().withColumn("distances", pivot_distances(F.col("fingerprint")))
    rows = table.select("fingerprint", "distances", F.explode(_buckets(F.col("distances"), bits)).alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = rows.join(sizes, "bucket")
    a, b = shared.where(F.col("size") <= paired).alias("a"), shared.where(F.col("size") <= paired).alias("b")
    apart = F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)))
    pairs = (
        a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.fingerprint") < F.col("b.fingerprint")))
        .where(apart <= bits)
        .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= bits)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )
    crowded = shared.where(F.col("size") > paired).select("fingerprint").distinct()
    return pairs.unionByName(_near_links(crowded, bits))


def _near_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Link each number to the smallest one that is as near to a number between them."""
    own = F.col("fingerprint")
    flipped = [own.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)]
    if bits < 2:  # one bit apart: name the pair by its member without that bit, and the bit
        middle = [F.struct(own.bitwiseAND(F.lit(_signed(~(1 << i) & (1 << 64) - 1))).alias("n"), F.lit(i).alias("i")) for i in range(64 * bits)]
    else:
        middle = [F.struct(n.alias("n"), F.lit(0).alias("i")) for n in (own, *flipped)]
    if not middle:
        return fingerprints.select(own.alias("a"), own.alias("b")).limit(0)
    near = fingerprints.select(own, F.explode(F.array(*middle)).alias("middle"))
    least = near.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return near.join(least, "middle").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def fingerprint_groups(fingerprints: DataFrame, bits: int = BITS) -> DataFrame:
    """(fingerprint, group) for every distinct number; linked ones share a group."""
    links = connected_components(fingerprint_links(fingerprints, bits), "a", "b")
    own = fingerprints.select("fingerprint").distinct()
    found = own.join(links, F.col("fingerprint") == F.col("node"), "left")
    return found.select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row.

    ``component_id`` is the smallest key in the row's group: all documents that links
    of at most ``bits`` differing bits reach.  Texts without words have fingerprint 0
    and are linked like others.  A null key never names a group that has another key.
    """
    path = f"{run_folder(docs.sparkSession, 'simhash')}/fingerprints"
    with_fingerprint(docs.select(key, text), shingle, text).select(key, "fingerprint").write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    least = marked.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = least.join(fingerprint_groups(least, bits), "fingerprint")
    smallest = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    named = groups.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, that of the smallest key, with all its columns.

    Of repeated rows one stays.  A row with a null key stays only if its whole group has none.
    """
    mark, row = free_names(docs, "_fingerprint", "_row")
    marked = stored(with_fingerprint(docs, shingle, text, mark).withColumn(row, F.monotonically_increasing_id()), "simhash")
    # Survivors are chosen on narrow rows; the texts are only moved to drop the others.
    narrow = marked.select(F.col(mark).alias("fingerprint"), F.col(key).alias("key"), F.col(row).alias(row))
    groups = fingerprint_groups(narrow, bits)
    first = F.min(F.struct(F.col("key").isNull(), "key", "fingerprint", row))[row].alias(row)
    kept = narrow.join(groups, "fingerprint").groupBy("group").agg(first).select(row)
    return marked.join(kept, row, "left_semi").select(*docs.columns)
