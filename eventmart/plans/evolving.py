"""Schema evolution: union batches while preserving fields that producers have added over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.operators.batches import STRING_MAP_TYPE, extract_event_objects
from eventmart.sources.scratch import write_and_read

OTHER_KEYS = "other_keys"


def union_evolving_batches(
    files_df: DataFrame,
    path: str,
    extra_keys: Sequence[str] = (),
    metadata_keys: Sequence[str] = (),
) -> DataFrame:
    """Union the events of all well-formed files by JSON key, write them as one Parquet table, and return it.

    Events are not validated. Declared keys and ``extra_keys`` become columns, and the rest go into the
    ``other_keys`` map, so the schema never depends on the data. The ``metadata`` struct is built the same way.
    All values are stored as strings, and non-string values keep their JSON representation.
    """
    event_fields = [
        *(name for name in schemas.RAW.names if name != "metadata"),
        *extra_keys,
    ]
    metadata_fields = [*schemas.METADATA.names, *metadata_keys]
    for names in (
        [*event_fields, "file_name", "metadata", OTHER_KEYS],
        [*metadata_fields, OTHER_KEYS],
    ):
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"columns must differ by more than case: {names}")
    event = F.col("event")
    metadata = F.col("metadata")
    parsed_metadata = F.when(
        event["metadata"].startswith("{"),
        F.from_json(event["metadata"], STRING_MAP_TYPE),
    )
    # Metadata that is not a JSON object does not fit the struct, so keep it in other_keys.
    top_level_map = F.map_filter(
        event,
        lambda key, value: (key != "metadata")
        | (value.isNotNull() & metadata.isNull()),
    )
    combined_df = (
        extract_event_objects(files_df, STRING_MAP_TYPE)
        .withColumn("metadata", parsed_metadata)
        .withColumn("event", top_level_map)
        .select(
            "file_name",
            *_map_to_columns(event, event_fields),
            F.when(
                metadata.isNotNull(),
                F.struct(*_map_to_columns(metadata, metadata_fields)),
            ).alias("metadata"),
        )
    )
    return write_and_read(combined_df, path)


def _map_to_columns(map_col: Column, names: Sequence[str]) -> list[Column]:
    remaining_entries = F.map_filter(map_col, lambda key, _: ~key.isin(*names))
    return [
        *(map_col[name].alias(name) for name in names),
        remaining_entries.alias(OTHER_KEYS),
    ]
