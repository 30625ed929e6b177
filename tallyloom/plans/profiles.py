"""Jobs that sync the user profile search index with the profile tables.

The index has one document per login. Null fields are treated as absent, so a partial update never clears a field. An
empty string is a regular value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    size,
    split,
    struct,
    to_json,
)

from tallyloom.operators.joins import outer_join_all, stack
from tallyloom.operators.ordering import with_running_total
from tallyloom.operators.patches import backfill_patches, merge_patches
from tallyloom.operators.profiling import profile_columns
from tallyloom.plans import job
from tallyloom.sources.buckets import PartialUpsertTable
from tallyloom.sources.delivery import Channel, Transport
from tallyloom.sources.files import write_lines
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table
from tallyloom.workspace import new_folder

# Document fields: the string columns from user_profiles, plus the supplementary columns from extra_profiles.
PROFILE_FIELDS = (
    "login_id",
    "device_type",
    "device_id",
    "device_address",
    "email",
    "image",
    "nick_name",
    "social_id",
    "sex",
    "phone_no",
    "school_name",
    "major",
    "sign_ature",
    "weichat_image",
    "weichat_nick",
    "openid",
)
SUPPLEMENT_FIELDS = ("activity_image", "entrance_year")


def to_document_field(col_name: str) -> str:
    """Convert a snake_case column name to its camelCase document field name."""
    first, *rest = col_name.split("_")
    return first + "".join(map(str.capitalize, rest))


def profile_index(
    spark: SparkSession, store_dir: str | None = None
) -> PartialUpsertTable:
    """Return the profile index table. Each upsert overwrites only the fields it provides."""
    schema = ", ".join(
        f"{name} string" for name in (*PROFILE_FIELDS, *SUPPLEMENT_FIELDS)
    )
    return PartialUpsertTable(
        spark, f"{store_dir or new_folder(spark, 'profiles')}/index", schema, "login_id"
    )


def build_profile_documents(profiles: DataFrame) -> DataFrame:
    """Build a sparse document per profile with a login. Logins are phone numbers, so they fill a null ``phone_no``."""
    documents = profiles.filter(isnotnull("login_id")).select(
        "profile_id", *PROFILE_FIELDS
    )
    return documents.withColumn("phone_no", coalesce("phone_no", "login_id"))


def build_upsert_body(fields: Sequence[str] = PROFILE_FIELDS) -> Column:
    """Serialise a document as the JSON body of a partial update, omitting null fields."""
    document = struct(*(col(name).alias(to_document_field(name)) for name in fields))
    return to_json(
        struct(lit(True).alias("doc_as_upsert"), document.alias("doc")),
        {"ignoreNullFields": "true"},
    )


@job
def profile_index_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert all profiles into the index, oldest first, and return the index as one row per login and field.

    The upsert requests are also written as JSON Lines for a search cluster that mirrors the index.
    """
    documents = build_profile_documents(read_table(spark, data_dir, "user_profiles"))
    write_lines(
        documents,
        build_upsert_body(),
        Report(spark, output_dir).path("upsert_requests"),
    )
    index = profile_index(spark, store_dir)
    index.upsert(merge_patches(documents, ["login_id"], "profile_id"))
    entries = index.read()
    fields = entries.select(
        "login_id",
        *(col(name).alias(to_document_field(name)) for name in entries.columns),
    )
    return fields.unpivot("login_id", None, "field_name", "field_value").filter(
        isnotnull("field_value")
    )


@job
def profile_merge_backfill(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Merge activity images and entrance years into the index, then backfill missing images from ``activity_image``.

    A new index is first bootstrapped from ``user_profiles``. ``inserted`` and ``backfilled`` flag this run's changes.
    """
    index = profile_index(spark, store_dir)
    if index.is_new():
        documents = build_profile_documents(
            read_table(spark, data_dir, "user_profiles")
        )
        index.upsert(merge_patches(documents, ["login_id"], "profile_id"))

    supplements = read_table(spark, data_dir, "extra_profiles").select(
        "login_id", "extra_id", *SUPPLEMENT_FIELDS
    )
    supplements = supplements.filter(isnotnull("login_id"))
    inserted = index.new_keys(supplements).withColumn("inserted", lit(True))
    index.upsert(merge_patches(supplements, ["login_id"], "extra_id"))
    backfilled = index.upsert(
        backfill_patches(index.read(), ["login_id"], "image", "activity_image")
    )

    entries = index.read().select("login_id", "email", "image", *SUPPLEMENT_FIELDS)
    changes = outer_join_all(
        [inserted, backfilled.select("login_id", lit(True).alias("backfilled"))],
        "login_id",
    )
    return entries.join(changes, "login_id", "left").fillna(
        {"inserted": False, "backfilled": False}
    )


def build_upsert_requests(
    df: DataFrame, table: str, step: int, id_col: str, fields: Sequence[str]
) -> DataFrame:
    """Build one upsert request per row, keyed ``<table>/<id>/<login>`` and ordered per login by ``step``, then ID."""
    return df.select(
        concat_ws("/", lit(table), id_col, "login_id").alias("request_key"),
        build_upsert_body(fields).alias("body"),
        col("login_id").alias("lane"),
        array(lit(step), id_col).alias("sequence"),
    )


@job
def profile_update_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Send all profiles, then all supplements, to an external index as upserts and return the accepted requests.

    Requests are keyed ``<table>/<id>/<login>`` and sent oldest first per login. An undelivered request blocks later
    ones for that login; a restart sends the remainder. Requests go to ``transport``, which defaults to
    ``received/profiles`` in the store. ``arrival_no`` numbers each login's accepted requests in arrival order.
    """
    profiles = build_profile_documents(read_table(spark, data_dir, "user_profiles"))
    supplements = read_table(spark, data_dir, "extra_profiles").filter(
        isnotnull("login_id")
    )
    requests = [
        build_upsert_requests(
            profiles, "user_profiles", 1, "profile_id", PROFILE_FIELDS
        ),
        build_upsert_requests(
            supplements,
            "extra_profiles",
            2,
            "extra_id",
            ("login_id", *SUPPLEMENT_FIELDS),
        ),
    ]
    channel = Channel(spark, store_dir, "profiles", transport)
    channel.send(stack(requests), in_order=True)

    key_parts = split("request_key", "/", 3)
    accepted = channel.accepted().withColumns({"login_id": key_parts[2], "one": lit(1)})
    return with_running_total(accepted, ["login_id"], ["arrival"], "one").select(
        key_parts[0].alias("source_table"),
        key_parts[1].cast("bigint").alias("source_id"),
        "login_id",
        col("running_total").alias("arrival_no"),
        size(from_json("body", "doc map<string, string>")["doc"]).alias("field_count"),
        col("body").alias("request"),
    )


@job
def table_profile(
    spark: SparkSession, data_dir: str, *, table: str = "user_profiles"
) -> DataFrame:
    """Profile every column of a table: its type, missing values, distinct values and most common value."""
    return profile_columns(read_table(spark, data_dir, table))
