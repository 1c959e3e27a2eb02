"""Jobs that write, delete, encode and decode documents."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.common import Output, validate_city_records, load_keyspace_documents
from termloom.operators import codec, keyspace, records
from termloom.sources.dataset import Dataset
from termloom.spec import IndexSpec, Text

# Maps city columns to their stored field names, where the two differ. None excludes the column.
CITY_STORED_AS = {"city_name": "name", "lon_lat": "location", "memo": None}


def put_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert city records into the cities table, merging field by field. Writes ``cities`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    valid_df = validate_city_records(data, out)
    return out.table("cities").overwrite(
        records.merge_records(data["cities"], valid_df, "city")
    )


def put_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest city record per key, replacing the whole document. Writes ``cities`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    valid_df = validate_city_records(data, out)
    return out.table("cities").overwrite(
        records.replace_records(data["cities"], valid_df, "city")
    )


def doc_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each city record as the keyspace's field name/value string pairs. Writes ``rejects``."""
    valid_df = validate_city_records(Dataset(spark, data_dir), Output(spark, out_dir))
    deduplicated_df = valid_df.select("record_id", "doc_key", "city").distinct()
    return codec.encode_records(deduplicated_df, "city", CITY_STORED_AS)


def apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the write log to the keyspace. Writes ``keyspace`` and ``rejects``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    valid_df, rejected_df = keyspace.validate_writes(data["doc_writes"])
    out.table("rejects").overwrite(rejected_df)
    return out.table("keyspace").overwrite(
        keyspace.apply_writes(data["hash_fields"], valid_df)
    )


def write_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the write log into ``valid_writes`` and ``rejects``, and return the rejected writes with their reasons."""
    out = Output(spark, out_dir)
    valid_df, rejected_df = keyspace.validate_writes(
        Dataset(spark, data_dir)["doc_writes"]
    )
    out.table("valid_writes").overwrite(valid_df.dropDuplicates(["seq"]))
    return (
        out.table("rejects")
        .overwrite(rejected_df)
        .select("seq", "doc_key", "op", "reason")
    )


def delete_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove every document with a delete in the write log, ignoring all other operations. Writes ``keyspace``."""
    data = Dataset(spark, data_dir)
    remaining_df = records.delete_keys(
        data["hash_fields"], data["doc_writes"].filter("op = 'delete'")
    )
    return Output(spark, out_dir).table("keyspace").overwrite(remaining_df)


def purge_indexed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the expired offers and venues, then drop the index and delete its documents. Writes ``keyspace``."""
    data = Dataset(spark, data_dir)
    out = Output(spark, out_dir)
    filter_options = {
        "prefixes": ("offer:", "venue:"),
        "filter": "doc['status'] = 'expired'",
    }
    spec = IndexSpec("expired", (Text("title"),), content=False, **filter_options)
    out.catalog.create(spec, load_keyspace_documents(data, spec), rebuild=True)
    return out.catalog.purge(spec.name, data["hash_fields"], out.table("keyspace"))


def decode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the keyspace into one string map per document."""
    documents_df = codec.decode_maps(Dataset(spark, data_dir)["hash_fields"])
    return documents_df.selectExpr("doc_key", "doc", "bigint(size(doc)) AS n_fields")


def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every keyspace document to a typed schema, defaulting missing fields to their type's zero value."""
    schema = "title string, pub_year bigint, active boolean, score float"
    return codec.decode_typed(
        Dataset(spark, data_dir)["hash_fields"], schema, {"pub_year": "year"}
    )
