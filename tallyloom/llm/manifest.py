"""Merkle manifest of a corpus: one root digest covering every row, and a short inclusion proof for each.

The rows of each partition, such as a language, are the leaves of a tree whose root is the partition's ``subroot``. The
subroots are the leaves of a top-level tree, stored as ``crown``. Every node is labelled with the interval
``lo <= rank < hi`` of its descendant leaves. A node's ancestor on a level is the node whose interval contains its own,
and its siblings are the children in the rest of the parent's interval. Proofs are propagated from the root one level at
a time, so no join key has more rows than a node has children, and the shared upper part of a proof is never shuffled
once per row.

Digests are lowercase hexadecimal SHA-256. A parent's digest is the hash of its children's concatenated digests.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.operators.joins import lookup_join, stack
from tallyloom.operators.ordering import with_running_total
from tallyloom.sources.reports import Report
from tallyloom.workspace import Scratch, literal_table, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_SCHEMA = (
    "tree struct<part:string>, leaves bigint, lo bigint, hi bigint, digest string"
)
_CHILDREN_TYPE = "array<struct<lo:bigint, hi:bigint, digest:string>>"
_PROOF_TYPE = "array<struct<left:string, right:string>>"
_SUMMARY_SCHEMA = "fields array<string>, part_by string, fanout int, height int, crown_height int, root string"


def row_digest(fields: Sequence[str]) -> Column:
    """Hash the fields, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf digest and its proof. Comparing it with a trusted root is enough to verify a row."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return sha2(
        concat_ws(
            "", transform(proof, lambda step: concat(step["left"], step["right"]))
        ),
        256,
    )


@dataclass(frozen=True)
class _MerkleTrees:
    """Merkle trees stored as one table per level. Each node stores its ``tree`` and that tree's number of ``leaves``."""

    tables: Report
    name: str
    leaf_key: str
    fanout: int

    def grow(self, leaves: DataFrame, order: Sequence[str]) -> int:
        """Rank the leaf rows (``tree``, ``digest``), build and store every level, and return the maximum height."""
        ranked = with_running_total(
            leaves.withColumn("one", lit(1)), ["tree"], order, "one", leaves="one"
        )
        nodes = ranked.withColumns(
            {"lo": col("running_total") - 1, "hi": col("running_total")}
        )
        nodes = self.tables.publish(
            f"{self.name}/0", nodes.drop("one", "running_total")
        )
        max_leaves = nodes.agg(F.max("leaves")).first()[0] or 0
        height = 0
        while self.fanout**height < max_leaves:
            height += 1
            sibling_groups = nodes.filter(~self._is_root()).groupBy(
                "tree", "leaves", self._bucket(height).alias("bucket")
            )
            children = sort_array(collect_list(struct("lo", "hi", "digest"))).alias(
                "children"
            )
            parents = sibling_groups.agg(
                F.min("lo").alias("lo"), F.max("hi").alias("hi"), children
            ).drop("bucket")
            digest = sha2(concat_ws("", "children.digest"), 256)
            nodes = self.tables.publish(
                f"{self.name}/{height}", parents.withColumn("digest", digest)
            )
        return height

    def level(self, level: int) -> DataFrame:
        extra_field = f"children {_CHILDREN_TYPE}" if level else self.leaf_key
        return self.tables.read(
            f"{self.name}/{level}", f"{_NODE_SCHEMA}, {extra_field}"
        )

    def roots(self, height: int) -> DataFrame:
        levels = [
            self.level(level).withColumn("height", lit(level))
            for level in range(height + 1)
        ]
        return (
            stack(levels)
            .filter(self._is_root())
            .select("tree", "leaves", "height", "digest")
        )

    def prove(self, leaves: DataFrame, roots: DataFrame, height: int) -> DataFrame:
        """Add ``subroot`` and ``proof`` to rows with a leaf's tree and interval. Each proof ends with its root's proof."""
        # Give each root a dummy parent with null children, which propagates its proof without adding a step.
        dummy_parents = roots.withColumns(
            {
                "lo": lit(0),
                "hi": col("leaves"),
                "children": lit(None).cast(_CHILDREN_TYPE),
            }
        )
        with_proofs = []
        for level in range(height, -1, -1):
            parents = stack(
                [dummy_parents.filter(col("height") == level), *with_proofs]
            )
            with_proofs = [
                self._below(self.level(level) if level else leaves, parents, level + 1)
            ]
        return with_proofs[0]

    def _below(self, nodes: DataFrame, parents: DataFrame, level: int) -> DataFrame:
        """Join nodes to their parents on ``level`` by interval containment, and extend the parents' proofs."""
        bucket = self._bucket(level).alias("bucket")
        lo = col("lo")
        hi = col("hi")
        parents = parents.select(
            "tree",
            bucket,
            struct("lo", "hi", "children", "subroot", "proof").alias("parent"),
        )
        parent = col("parent")
        joined = lookup_join(nodes.select("*", bucket), parents, ["tree", "bucket"])
        contained = joined.filter((parent["lo"] <= lo) & (hi <= parent["hi"]))
        left = F.filter(parent["children"], lambda child: child["hi"] <= lo)["digest"]
        right = F.filter(parent["children"], lambda child: child["lo"] >= hi)["digest"]
        step = array(
            struct(
                concat_ws("", left).alias("left"), concat_ws("", right).alias("right")
            )
        )
        proof = when(parent["children"].isNull(), parent["proof"]).otherwise(
            concat(step, parent["proof"])
        )
        return contained.select(
            *nodes.columns, parent["subroot"].alias("subroot"), proof.alias("proof")
        )

    def _bucket(self, level: int) -> Column:
        """Return the bucket on ``level``. Intervals align to the level's width, so a node shares its ancestor's bucket."""
        return expr(f"lo div {self.fanout**level}")

    @staticmethod
    def _is_root() -> Column:
        return col("hi") - col("lo") == col("leaves")


def _open_merkle_trees(
    tables: Report, fanout: int
) -> tuple[_MerkleTrees, _MerkleTrees]:
    subtree_field = "below struct<tree:struct<part:string>, leaves:bigint, height:int>"
    return _MerkleTrees(tables, "parts", "doc_id bigint", fanout), _MerkleTrees(
        tables, "crown", subtree_field, fanout
    )


@dataclass(frozen=True)
class ManifestSummary:
    """A manifest's build metadata and ``root`` digest, which is None for an empty corpus."""

    fields: list[str]
    part_by: str
    fanout: int
    height: int
    crown_height: int
    root: str | None


class Manifest:
    """The stored Merkle trees of a corpus. They contain ids and digests, never document text."""

    def __init__(self, tables: Report, summary: ManifestSummary):
        self.summary = summary
        self._parts, self._crown = _open_merkle_trees(tables, summary.fanout)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        part_by: str = "lang",
        fanout: int = 8,
    ) -> "Manifest":
        """Hash the full values of ``fields`` in every row, and write the trees to a new directory at ``path``.

        Leaves are sorted by ``doc_id`` and partitions by their string value, both ascending with nulls first; ties on
        id are broken by digest. Duplicate rows each get a leaf, and a null field hashes differently from an empty one.
        Each group of ``fanout`` consecutive nodes, including a smaller final group, is merged into a parent until one
        node remains; a single leaf is its own root. There is no limit on the number or size of partitions. Other
        columns are ignored.
        """
        if fanout < 2:
            raise ValueError("A node must have room for at least two children")
        spark = docs.sparkSession
        tables = Report(docs.sparkSession, path)
        partition_trees, top_tree = _open_merkle_trees(tables, fanout)
        tree_key = struct(col(part_by).cast("string").alias("part")).alias("tree")
        with Scratch() as scratch:
            leaves = docs.select(
                tree_key,
                col("doc_id").cast("bigint"),
                row_digest(fields).alias("digest"),
            )
            height = partition_trees.grow(scratch.table(leaves), ["doc_id", "digest"])
        top_key = struct(lit("").alias("part")).alias("tree")
        subroots = partition_trees.roots(height).select(
            top_key, struct("tree", "leaves", "height").alias("below"), "digest"
        )
        top_height = top_tree.grow(subroots, ["below"])
        root_row = top_tree.level(top_height).first()
        summary = ManifestSummary(
            list(fields),
            part_by,
            fanout,
            height,
            top_height,
            root_row and root_row["digest"],
        )
        tables.publish(
            "summary", literal_table(spark, [asdict(summary).values()], _SUMMARY_SCHEMA)
        )
        return cls(tables, summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a stored manifest. The summary is written last, so an incomplete manifest cannot be loaded."""
        tables = Report(spark, path)
        return cls(
            tables, ManifestSummary(*tables.read("summary", _SUMMARY_SCHEMA).first())
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for every row in the manifest.

        A proof has one step per ancestor, from leaf to root, holding the sibling digests ``left`` and ``right`` of the
        path. An empty corpus yields no rows.
        """
        return self._proven(self._parts.level(0)).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify every row of a full or partial copy of the corpus.

        Returns the columns of ``proofs``, taken from the manifest, plus ``folded_root``, the root recomputed from the
        row's current content and that proof, and ``verified``, whether it equals the manifest root. Each row is compared
        with the first leaf matching its id and content, falling back to the first matching its id. Id matching is
        null-safe. A row whose id is not in the manifest gets only the ``root`` and fails verification.
        """
        leaves = self._parts.level(0)
        join_key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("key")
        first_leaf = F.min(struct("tree", "lo", "hi", "digest"))
        by_id = leaves.groupBy(join_key).agg(
            first_leaf.alias("first_of_id"), count("*").alias("holders")
        )
        duplicate_id_leaves = lookup_join(
            leaves.select("*", join_key),
            by_id.filter("holders > 1").select("key"),
            "key",
            "semi",
        )
        by_content = duplicate_id_leaves.groupBy(
            "key", col("digest").alias("found")
        ).agg(first_leaf.alias("same"))

        rows = lookup_join(
            docs.select(join_key, row_digest(self.summary.fields).alias("found")),
            by_id,
            "key",
            "left",
        )
        rows = lookup_join(rows, by_content, ["key", "found"], "left")
        rows = materialize(
            rows.select(
                "key.doc_id", "found", coalesce("same", "first_of_id").alias("listed")
            )
        )
        with_proofs = self._proven(
            rows.filter(isnotnull("listed")).select("doc_id", "found", "listed.*")
        )
        recomputed = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(col("found"), col("proof"))
        )
        unmatched = rows.filter(isnull("listed")).select("doc_id", self._root())
        verified = coalesce(col("folded_root") == col("root"), lit(False)).alias(
            "verified"
        )
        return stack([recomputed, unmatched]).select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of manifest rows that have no unmodified copy in ``docs``."""
        digests = docs.select(
            row_digest(self.summary.fields).alias("digest")
        ).distinct()
        return lookup_join(self._parts.level(0), digests, "digest", "anti").select(
            "doc_id", col("digest").alias("leaf")
        )

    def _root(self) -> Column:
        return lit(self.summary.root).cast("string").alias("root")

    def _proven(self, leaves: DataFrame) -> DataFrame:
        height = self.summary.crown_height
        root = self._crown.roots(height).withColumns(
            {"subroot": col("digest"), "proof": array().cast(_PROOF_TYPE)}
        )
        subroots = self._crown.prove(self._crown.level(0), root, height)
        subroots = materialize(
            subroots.select("below.*", col("digest").alias("subroot"), "proof")
        )
        with_proofs = self._parts.prove(leaves, subroots, self.summary.height)
        return with_proofs.select("*", self._root()).withColumnRenamed("digest", "leaf")
