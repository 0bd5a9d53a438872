"""Export documents as newline-delimited JSON files for a search engine's bulk API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_bulk_requests(
    documents: DataFrame, index_name: str, id_column: str
) -> DataFrame:
    """Return each document's ID, the `action` line that upserts it by ID, and its `source` line."""
    action_metadata = F.struct(
        F.lit(index_name).alias("_index"), F.col(id_column).cast("string").alias("_id")
    )
    return documents.select(
        id_column,
        F.to_json(F.struct(action_metadata.alias("index"))).alias("action"),
        F.to_json(F.struct(*documents.columns), _JSON_OPTIONS).alias("source"),
    )


def export_bulk(
    documents: DataFrame,
    path: str,
    index_name: str,
    id_column: str,
    per_file: int = 10_000,
) -> None:
    """Write bulk files of at most `per_file` documents to the new directory `path`."""
    requests = build_bulk_requests(documents, index_name, id_column)
    payloads = requests.select(F.concat_ws("\n", "action", "source"))
    payloads.write.option("maxRecordsPerFile", per_file).text(path)
