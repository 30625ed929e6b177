"""One report per operator, run on the full tables in a data folder with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
)

from tallyloom.llm.corpus import read_corpus_table, configure_arrow_batch_size
from tallyloom.llm.decontamination import compute_benchmark_overlap
from tallyloom.llm.exact_dedup import find_exact_duplicates
from tallyloom.llm.language_id import LanguageIdentifier
from tallyloom.llm.licenses import summarise_licenses
from tallyloom.llm.minhash import MinHash
from tallyloom.llm.mixing import plan_copies, compute_source_rates
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.secret_scan import BASE_KINDS, scan_secrets
from tallyloom.llm.sharding import shard_documents
from tallyloom.llm.toxicity import ToxicityModel
from tallyloom.llm.url_rules import (
    ALLOW,
    BLOCK,
    ManualRule,
    classify_urls,
    mine_rules,
    url_parts,
)

# Weights are assigned round-robin to sources in name order, for 1.5 epochs overall and at most 2 epochs per source.
TRAINING_MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_rate": 2.0}

TRAINING_SHARDS = 24

# Manually curated URL allow and block rules.
LISTED_RULES = (
    ManualRule(ALLOW, "com", "/"),
    ManualRule(BLOCK, "example.com", "/en/"),
    ManualRule(ALLOW, "www.example.com", "/en/"),
    ManualRule(BLOCK, "net", "/es/"),
    ManualRule(BLOCK, "net", "/fr/"),
)

# Keywords for content categories excluded from the corpus. A page whose text contains one is labelled as blocked for
# URL rule mining.
BLOCKED_KEYWORDS = (
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in the given test fold. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents ``held_out`` from training."""
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels ``held_out`` from training."""
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    is_held_out = in_fold(0, 5)
    labels = (
        read_corpus_table(spark, sf_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out)
    )
    scored = ToxicityModel.fit(docs, labels).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "worst_passage"
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document, with label arrays as comma-separated strings."""
    summary = summarise_licenses(read_corpus_table(spark, sf_dir, "documents"))
    return summary.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels", "licenses")}
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets found in each document as ``kind:start:end``, with counts and a digest for the base kinds."""
    configure_arrow_batch_size(spark)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_findings(filter_findings(*BASE_KINDS)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a digest of the matched item ids."""
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, including repeats."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    sampling_plan = plan_copies(docs, compute_source_rates(docs, **TRAINING_MIX))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def url_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using the manual rules, falling back to rules mined from keyword-labelled pages.

    A mined rule needs support from two hosts to apply to other hosts. A fifth of the hosts are ``held_out`` from mining.
    """

    def is_held_out(host: Column) -> Column:
        return crc32(host) % 5 == 0

    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    page_text = regexp_replace("html", "<[^<>]*+>", " ")
    is_blocked = page_text.rlike(rf"(?iU)\b(?:{'|'.join(BLOCKED_KEYWORDS)})\b").alias(
        "blocked"
    )
    mined_rules = mine_rules(
        pages.filter(~is_held_out(url_parts(col("url"))[0])).select("url", is_blocked),
        min_hosts=2,
    )
    return classify_urls(pages, mined_rules, LISTED_RULES).withColumn(
        "held_out", is_held_out(col("host"))
    )


def exact_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir, "documents")).drop(
        "text_key"
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85)).drop(
        "text_key"
    )


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by bytes, so adding one would shift every boundary."""
    sharded = shard_documents(
        read_corpus_table(spark, sf_dir, "documents"), TRAINING_SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
