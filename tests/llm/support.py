"""Helpers for building test corpora, and reference implementations for validating the operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom import llm
from tallyloom.llm.corpus import SCHEMAS
from tallyloom.workspace import literal_table

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    text_key document place plan source_key kept keep_id count score lang_pred found node size source_size target rate
    copies words n_words label labels start end findings host path rule verdict tokens segment _slice _key dotted.name
    group offset slot tree digest lo hi leaf proof key run word n length
""".split()


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def random_words(seed: int, count: int, alphabet: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def random_text(seed: int, count: int, alphabet: str = "abcdefgh") -> str:
    return " ".join(random_words(seed, count, alphabet))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_corpus(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(rows_by_table.get(name, [])),
            to_arrow_schema(StructType.fromDDL(schema)),
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(
            connection.sql(
                Path(llm.__file__).with_name("sql").joinpath(f"{name}.sql").read_text()
            )
        )


def is_jvm_only(df: DataFrame) -> bool:
    return not re.search(
        "Eval|InArrow|InPandas|RDD", df._jdf.queryExecution().executedPlan().toString()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _reference_merkle_tree(
    digests: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fanout
            proof.append(
                {
                    "left": "".join(digests[start:pos]),
                    "right": "".join(digests[pos + 1 : start + fanout]),
                }
            )
        digests = [
            sha256("".join(digests[start : start + fanout]))
            for start in range(0, len(digests), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return digests[0], proofs


def reference_proofs(rows: list[dict], fanout: int = 8) -> list[tuple]:
    """Return (doc_id, leaf hash, partition root, root, Merkle proof) for each row, in leaf order."""
    partitions = defaultdict(list)
    for row in rows:
        partitions[row.get("lang")].append(
            (row["doc_id"] is not None, row["doc_id"], reference_leaf_hash(row))
        )
    ordered = [
        sorted(partitions[lang])
        for lang in sorted(partitions, key=lambda lang: (lang is not None, lang))
    ]
    trees = [
        _reference_merkle_tree([leaf for *_, leaf in partition], fanout)
        for partition in ordered
    ]
    root, subroot_proofs = _reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for partition, (subroot, leaf_proofs), subroot_proof in zip(
            ordered, trees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(partition, leaf_proofs)
    ]


def reference_variants(
    occurrences: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Find spelling variants by trying every single-character deletion and substitution.

    Return sorted (word, canonical form, root form, frequency, neighbour count, canonical form frequency) tuples.
    """
    freq = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) >= min_length and count >= min_count
    }
    neighbours = defaultdict(set)
    alphabet = {"", *"".join(freq)}
    for word in freq:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in alphabet
        }
        for other in (edits & freq.keys()) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    best = {
        word: min(others, key=lambda other: (-freq[other], other))
        for word, others in neighbours.items()
    }
    forms = {
        word: other for word, other in best.items() if freq[other] >= 2 * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            w,
            forms.get(w),
            find_root(w),
            freq[w],
            len(neighbours[w]),
            freq.get(forms.get(w)),
        )
        for w in freq
    )
