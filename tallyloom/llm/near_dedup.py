"""Near-duplicate detection using MinHash LSH, exact Jaccard verification and connected components.

Documents with identical shingle sets are collapsed into one node. Candidate pairs within a bucket are never materialized:

1. Each member is compared with the bucket's leader only. This connects nearly every duplicate group in linear time.
2. In buckets that still span several components, members with too many unique shingles to reach the threshold are
   pruned. The rest are compared in tiles (pairs of chunks) of bounded size, so no edge is lost however large a bucket
   is. Instead of its text, each member sends its tiles the small symmetric difference between its shingle set and that
   of a pivot member. Since (A ^ P) ^ (B ^ P) = A ^ B, the count of differing shingles is the same as for the full sets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import clip, explode_range
from tallyloom.llm.components import connected_components
from tallyloom.llm.corpus import deduplicate_by_report, document_sort_key, text_key
from tallyloom.llm.minhash import (
    MINHASH_DTYPE,
    MinHash,
    count_differing_shingles,
    build_parity_bitmaps,
    iter_shingle_sets,
)
from tallyloom.llm.words import text_bytes
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import Scratch, broadcast_if_small, materialize

_SKETCH_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, set_digest binary, signature binary"
_MEMBER_COLUMNS = (
    "contest",
    "chunk",
    "partners",
    "band",
    "node",
    "n_shingles",
    "component",
    "is_probe",
)


def _compute_sketches(docs: DataFrame, scheme: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, digests, signatures = [], [], []
            for shingles in iter_shingle_sets(batch["text"], scheme.shingle_words):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                signatures.append(scheme.signature(shingles).tobytes())
            sketch_cols = {
                "n_shingles": sizes,
                "set_digest": digests,
                "signature": signatures,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    **sketch_cols,
                }
            )

    return docs.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its first document. Node ids are stable only once written."""
    first_doc = F.min(struct(document_sort_key().alias("document"), "signature")).alias(
        "first"
    )
    grouped = sketches.filter("n_shingles > 0").groupBy("set_digest", "n_shingles")
    distinct_sets = grouped.agg(first_doc, count("*").alias("copies"))
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"),
        "set_digest",
        "n_shingles",
        "copies",
        "first.*",
    )


def _non_leader_members(nodes: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the members of each LSH bucket except its ``leader``, the node with the smallest id."""
    band_bytes = scheme.band_rows * MINHASH_DTYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = nodes.withColumn("band", explode_range(scheme.bands)).select(
        "node", "band", bucket.alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return lookup_join(
        members, buckets.filter("size > 1").drop("size"), "bucket"
    ).filter("node != leader")


def _multi_component_buckets(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the buckets that span more than one component, with the given aggregates."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_mixed"), *agg_exprs
    )
    return buckets.filter("is_mixed").drop("is_mixed")


class _LinkSearch:
    """Finds near-duplicate edges between LSH candidates, reading their texts from the corpus only once."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        scheme: MinHash,
        chunk_shingles: int,
        scratch: Scratch,
    ):
        self.scheme = scheme
        self.chunk_shingles = chunk_shingles
        self.scratch = scratch
        self.weight = col("n_shingles") + scheme.hashes
        self.followers = scratch.table(_non_leader_members(nodes, scheme))
        candidate_ids = self.followers.select(
            explode(array("node", "leader")).alias("node")
        ).distinct()
        candidates = scratch.table(
            lookup_join(
                nodes.select("node", "document", "n_shingles"),
                candidate_ids,
                "node",
                "semi",
            )
        )
        self.candidates = broadcast_if_small(candidates)
        candidate_docs = lookup_join(
            docs.select(document_sort_key().alias("document"), "text"),
            self.candidates,
            "document",
        )
        signatures = lookup_join(
            nodes.select("node", "signature"),
            self.candidates.select("node"),
            "node",
            "semi",
        )
        self.texts = scratch.table(
            candidate_docs.select("node", "text")
            .dropDuplicates(["node"])
            .join(signatures, "node")
        )

    def components(self) -> DataFrame:
        leader_tiles = lookup_join(
            _tiles(self._chunks(self._leader_contests())), self.texts, "node"
        )
        leader_components = connected_components(
            self._links(leader_tiles, _compute_shingle_sets), self.scratch
        )
        remaining = self._chunks(
            self._remaining_contests(broadcast_if_small(leader_components))
        )
        new_edges = self.scratch.table(
            self._links(_tiles(self._with_differences(remaining)), _decode_differences)
        )
        return (
            leader_components
            if new_edges.isEmpty()
            else connected_components(leader_components.union(new_edges), self.scratch)
        )

    def _with_sizes(self, members: DataFrame) -> DataFrame:
        return lookup_join(
            members, self.candidates.select("node", "n_shingles"), "node"
        )

    def _leader_contests(self) -> DataFrame:
        """Build one comparison group (``contest``) per leader: the leader as probe, and its distinct followers in all bands."""
        endpoints = explode(array("node", "leader")).alias("node")
        members = self._with_sizes(
            self.followers.select(col("leader").alias("contest"), endpoints).distinct()
        )
        is_leader = col("node") == col("contest")
        return members.withColumns(
            {"band": lit(0), "component": col("node"), "is_probe": is_leader}
        )

    def _remaining_contests(self, components: DataFrame) -> DataFrame:
        """Build a comparison group from each bucket's followers, using those outside its largest component as probes."""
        labelled = self._with_sizes(
            lookup_join(self.followers.drop("leader"), components, "node", "left")
        )
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        unresolved = lookup_join(
            labelled,
            _multi_component_buckets(labelled, F.min("n_shingles").alias("smallest")),
            "bucket",
        )
        members = self._possible_partners(self.scratch.table(unresolved))
        component_sizes = members.groupBy("bucket", "component").count()
        largest_component = F.max(struct("count", "component"))["component"].alias(
            "largest"
        )
        candidates = lookup_join(
            members,
            _multi_component_buckets(component_sizes, largest_component),
            "bucket",
        )
        candidates = candidates.withColumn(
            "is_probe", col("component") != col("largest")
        )
        return self._pooled_where_cheaper(
            self.scratch.table(candidates.withColumnRenamed("bucket", "contest"))
        )

    def _pooled_where_cheaper(self, members: DataFrame) -> DataFrame:
        """Merge comparison groups that share the same largest component, unless that shuffles more data to tiles.

        A large duplicate cluster fills a bucket in every band, but is sent only once when merged. A long chain of
        similar documents is cheaper left unmerged.
        """
        pooled = members.withColumns(
            {"contest": col("largest"), "band": lit(0), "pooled": lit(True)}
        ).distinct()
        alternatives = members.withColumn("pooled", lit(False)).union(pooled)
        shuffle_cost = F.sum(self.weight) * ceil(
            F.sum(when(col("is_probe"), self.weight)) / self.chunk_shingles
        )
        costs = alternatives.groupBy("largest", "pooled", "contest").agg(
            shuffle_cost.alias("sent")
        )
        saving = F.sum(when(col("pooled"), -col("sent")).otherwise(col("sent")))
        cheapest = self.scratch.table(
            costs.groupBy("largest").agg((saving >= 0).alias("pooled"))
        )
        return lookup_join(
            alternatives, broadcast_if_small(cheapest), ["largest", "pooled"], "semi"
        )

    def _possible_partners(self, members: DataFrame) -> DataFrame:
        """Prune members that would miss the threshold even if one other member had all their non-unique shingles.

        Pages generated from one template fill a bucket without being near-duplicates; this avoids comparing them pairwise.
        """
        shingle_words = self.scheme.shingle_words

        @arrow_udf("array<bigint>")
        def extract_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    shingles.view(np.int64)
                    for shingles in iter_shingle_sets(texts, shingle_words)
                ],
                pa.list_(pa.int64()),
            )

        texts = lookup_join(
            self.texts, members.select("node").distinct(), "node", "semi"
        )
        shingles = texts.select(
            "node", explode(extract_shingles("text")).alias("shingle")
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("node").alias("node"), count("*").alias("owners")
        )
        unique_counts = (
            shingle_counts.filter("owners = 1")
            .groupBy("node")
            .agg(count("*").alias("private"))
        )
        max_overlap = col("n_shingles") - coalesce("private", lit(0))
        min_union = col("n_shingles") + greatest(col("smallest") - max_overlap, lit(0))
        candidates = lookup_join(members, unique_counts, "node", "left").filter(
            self.scheme.reaches_threshold(max_overlap, min_union)
        )
        return self.scratch.table(candidates.drop("private", "smallest"))

    def _chunks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each comparison group into ``chunks``, with the probe chunks first.

        Each member is compared against the first ``partners`` chunks. When there are few probes they are cheap to
        replicate, so non-probes are split into smaller chunks across more tasks. A small group is a single tile. Only
        then may probes and non-probes share a chunk, since a tile iterates over the probes of its first chunk only.
        The pivot is the smallest set, so a member's difference from it is at most twice the size of the member's set.
        """
        is_probe = col("is_probe")
        chunk_weight = self.chunk_shingles
        probe_weight = F.sum(when(is_probe, self.weight))
        other_weight = F.sum(when(~is_probe, self.weight))
        other_chunk_weight = clip(probe_weight, chunk_weight / 16, chunk_weight)
        is_split = (other_weight > other_chunk_weight) | (probe_weight > chunk_weight)
        chunk_counts = members.groupBy("contest").agg(
            ceil(probe_weight / chunk_weight).alias("probe_chunks"),
            when(is_split, ceil(other_weight / other_chunk_weight))
            .otherwise(0)
            .alias("other_chunks"),
            F.min(struct("n_shingles", "node"))["node"].alias("pivot"),
        )
        probe_chunks = col("probe_chunks")
        other_chunks = col("other_chunks")
        node_hash = xxhash64("node")
        in_probe_chunk = is_probe | (other_chunks == 0)
        chunk = when(in_probe_chunk, pmod(node_hash, probe_chunks)).otherwise(
            probe_chunks + pmod(node_hash, other_chunks)
        )
        chunk_cols = {
            "chunk": chunk,
            "chunks": probe_chunks + other_chunks,
            "partners": probe_chunks + when(in_probe_chunk, other_chunks).otherwise(0),
            "is_pivot": col("node") == col("pivot"),
        }
        return (
            lookup_join(members, chunk_counts, "contest")
            .withColumns(chunk_cols)
            .select(*_MEMBER_COLUMNS, "chunks", "is_pivot")
        )

    def _with_differences(self, members: DataFrame) -> DataFrame:
        """Add each member's ``signature`` and symmetric ``difference`` from the pivot, which is replicated to every chunk."""
        scheme = self.scheme
        output_cols = [*_MEMBER_COLUMNS, "signature"]

        def compute_differences(chunk: pa.Table) -> pa.Table:
            shingle_sets = _compute_shingle_sets(chunk, scheme)
            pivot = shingle_sets[chunk["is_pivot"].to_numpy().argmax()]
            differences = [
                np.setxor1d(shingles, pivot, assume_unique=True).tobytes()
                for shingles in shingle_sets
            ]
            rows = chunk.select(output_cols).append_column(
                "difference", pa.array(differences, pa.binary())
            )
            return rows.filter(pc.equal(chunk["seat"], chunk["chunk"]))

        chunk_ids = when(
            col("is_pivot"), sequence(lit(0), col("chunks") - 1)
        ).otherwise(array("chunk"))
        replicated = lookup_join(
            members.withColumn("seat", explode(chunk_ids)), self.texts, "node"
        )
        schema = replicated.select(*output_cols, lit(b"").alias("difference")).schema
        return replicated.groupBy("contest", "seat").applyInArrow(
            compute_differences, schema
        )

    def _links(
        self,
        tiles: DataFrame,
        get_sets: Callable[[pa.Table, MinHash], list[np.ndarray]],
    ) -> DataFrame:
        """Find edges between components by comparing each probe with all members of its comparison group."""
        scheme = self.scheme

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by(
                [
                    ("chunk", "ascending"),
                    ("is_probe", "descending"),
                    ("node", "ascending"),
                ]
            )
            edges = np.array(
                list(_find_spanning_links(tile, get_sets(tile, scheme), scheme)),
                np.int64,
            ).reshape(-1, 2)
            return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

        return tiles.groupBy("contest", "probe_chunk", "target_chunk").applyInArrow(
            find_edges, "one bigint, other bigint"
        )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (pair of probe and target chunks) that includes its chunk."""
    replicated = members.withColumn("partner", explode_range(col("partners")))
    tile_cols = {
        "probe_chunk": least("chunk", "partner"),
        "target_chunk": greatest("chunk", "partner"),
    }
    return replicated.withColumns(tile_cols).drop(
        "partner", "partners", "chunks", "is_pivot"
    )


def _compute_shingle_sets(rows: pa.Table, scheme: MinHash) -> list[np.ndarray]:
    return list(iter_shingle_sets(rows["text"].combine_chunks(), scheme.shingle_words))


def _decode_differences(rows: pa.Table, _: MinHash) -> list[np.ndarray]:
    return [
        np.frombuffer(difference, np.uint64)
        for difference in rows["difference"].to_pylist()
    ]


def _find_spanning_links(
    tile: pa.Table, shingle_sets: list[np.ndarray], scheme: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that merge the tile's components, skipping pairs that are already connected.

    ``shingle_sets`` holds the members' shingles, or their symmetric differences from a common set. A pair must pass an
    exact bitmap bound, then the signature filter, and finally a check on the full count of differing shingles.
    """
    signatures = (
        text_bytes(tile["signature"].combine_chunks())[0]
        .view(MINHASH_DTYPE)
        .reshape(len(tile), -1)
    )
    sizes = tile["n_shingles"].to_numpy()
    bitmaps = build_parity_bitmaps(shingle_sets, sizes.mean())
    components = tile["component"].to_numpy().copy()
    chunks = tile["chunk"].to_numpy()
    band = tile["band"][0].as_py()
    first_target = np.searchsorted(chunks, tile["target_chunk"][0].as_py())
    for probe in np.flatnonzero(
        tile["is_probe"].to_numpy() & (chunks == tile["probe_chunk"][0].as_py())
    ):
        start = max(probe + 1, first_target)
        diff_counts = np.bitwise_count(bitmaps[start:] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = scheme.similar(sizes[start:] + sizes[probe], diff_counts)
        targets = start + np.flatnonzero(
            is_candidate & (components[start:] != components[probe])
        )
        if len(targets):
            targets = targets[
                scheme.promising(signatures[probe], signatures[targets], band)
            ]
        if len(targets):
            diff_counts = count_differing_shingles(
                shingle_sets[probe], [shingle_sets[i] for i in targets]
            )
            for component in set(
                components[
                    targets[scheme.similar(sizes[targets] + sizes[probe], diff_counts)]
                ]
            ):
                yield components[probe], component
                components[components == component] = components[probe]


def find_near_duplicates(
    docs: DataFrame, scheme: MinHash | None = None, *, chunk_shingles: int = 400_000
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    Documents are linked if the Jaccard similarity of their word shingles reaches the scheme's threshold (by default,
    five-word shingles and 0.8). ``component_id`` is the smallest id in the connected component, and that document is
    ``kept``; a row with a null id is kept only if all ids in its component are null. A text that is null or has no
    words has no shingles and is never linked. Duplicate rows get the same result, and empty input returns no rows.
    ``chunk_shingles`` controls how much of a bucket one task holds and does not affect the result.
    """
    scheme = scheme or MinHash()
    docs = docs.select(col("doc_id").cast("bigint"), text_key(), "text")
    with Scratch() as scratch:
        sketches = scratch.table(_compute_sketches(docs, scheme))
        nodes = scratch.table(_deduplicate_shingle_sets(sketches))
        components = _LinkSearch(
            docs, nodes, scheme, chunk_shingles, scratch
        ).components()
        labelled = lookup_join(nodes, broadcast_if_small(components), "node", "left")
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        clusters = labelled.groupBy("component").agg(
            F.min("document").alias("keeper"), F.sum("copies").alias("size")
        )
        canonical_docs = lookup_join(
            labelled, clusters.filter("size > 1"), "component"
        ).select("set_digest", "keeper")
        canonical_key = coalesce("keeper", document_sort_key())
        result_cols = canonical_key["doc_id"].alias("component_id"), (
            canonical_key == document_sort_key()
        ).alias("kept")
        joined = lookup_join(sketches, canonical_docs, "set_digest", "left")
        return materialize(
            joined.select("doc_id", "n_shingles", *result_cols, "text_key")
        )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash | None = None) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicates`` cluster, even if the input has duplicate rows."""
    return deduplicate_by_report(docs, find_near_duplicates(docs, scheme))
