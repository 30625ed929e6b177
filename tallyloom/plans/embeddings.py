"""LSH nearest-neighbour search over embeddings, which are too high-dimensional for the cell index to prune."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, isnotnull, mode, size

from tallyloom.functions.numeric import is_finite
from tallyloom.learning import evaluation, projections
from tallyloom.learning.neighbours import majority_vote
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.plans import job
from tallyloom.sources.reports import Report
from tallyloom.workspace import literal_table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.schema(EMBEDDING_SCHEMA).parquet(f"{data_dir}/embeddings.parquet")
    well_formed = raw.filter(
        isnotnull("vec_id") & (size("embedding") > 0) & forall("embedding", is_finite)
    )
    dimension = well_formed.agg(mode(size("embedding"), deterministic=True)).first()[0]
    valid = well_formed.filter(size("embedding") == dimension)
    return valid.select("vec_id", "label", col("embedding").cast("array<double>")).toDF(
        "id", "label", "features"
    )


@job
def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    query_every: int = 20,
    recall: float = 0.95,
    bucket_rows: int = projections.ROWS_PER_BUCKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``embeddings`` of each vector whose id is divisible by ``query_every``.

    Self-matches are excluded, as are vectors with null or non-finite elements or a dimension other than the most common
    one. ``recall=1`` makes the search exact. Publishes search statistics as ``search``, and metrics for predicting each
    query's label by majority vote of its neighbours as ``class_scores``.
    """
    vectors = _read_valid_embeddings(spark, data_dir)
    report = Report(spark, output_dir)
    queries = vectors.filter(col("id") % query_every == 0)
    search = projections.lsh_nearest_neighbours(
        vectors, queries, k + 1, recall, bucket_rows=bucket_rows
    )
    matches = search.neighbours.filter(col("id") != col("neighbour_id"))
    matches = report.publish(
        "neighbours",
        top_k_per_group(matches, k, ["id"], ["neighbour_rank"], "neighbour_rank"),
    )
    predictions = majority_vote(matches.filter(isnotnull("neighbour_label")))
    report.publish_all(
        {
            "search": literal_table(
                spark, [search[1:]], "share_compared double, sample_recall double"
            ),
            "class_scores": evaluation.class_scores(predictions, "label", "prediction"),
        }
    )
    return matches.select(
        col("id").alias("vec_id"), "neighbour_rank", "neighbour_id", "distance"
    )
