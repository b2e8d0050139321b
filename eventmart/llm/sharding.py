"""Size-bounded sharding using extendible hashing.

A document's address is the hash of its id. The directory maps address prefixes to buckets, and a bucket is split
on its next bit only when it exceeds the byte limit. As the corpus grows, documents therefore move only if their
own bucket splits. A bucket id is a leading 1 bit followed by the prefix: the root is 1, and the children of
bucket ``b`` are ``2b`` and ``2b + 1``.

Implemented entirely with the DataFrame API.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.documents import text_or_empty
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.sources.scratch import intermediate_tables, materialize

SHARD_BYTES = 16 << 20
ADDRESS_BITS = 62

# Number of split levels resolved in one aggregation pass.
BITS_PER_PASS = 12

# Broadcast directories with up to this many buckets. Larger ones use a shuffle join.
BROADCAST_BUCKETS = 1_000_000


def build_directory(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return buckets covering each address exactly once: ``bucket``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes``.

    A row's size is the UTF-8 byte length of its text, or zero if null. Rows with the same id cannot be split, so
    their bucket may overflow. ``rows_per_page`` is then a safe row count per shard, and is null otherwise.
    Empty input produces an empty directory.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with intermediate_tables(documents.sparkSession) as store:
        pending = store(
            documents.select(
                _hash_address().alias("address"),
                F.octet_length(text_or_empty()).alias("size"),
            )
        )
        pass_results = []
        for min_depth in range(0, ADDRESS_BITS + 1, BITS_PER_PASS):
            max_depth = min(min_depth + BITS_PER_PASS - 1, ADDRESS_BITS)
            pass_results.append(
                store(_compute_bucket_sizes(pending, min_depth, max_depth, max_bytes))
            )
            oversized = pass_results[-1].filter(
                F.col("splits") & (F.col("depth") == max_depth)
            )
            if oversized.isEmpty():
                break
            hot_keys = find_hot_keys(oversized, ["bucket"], weight="n_docs")
            bucketed = pending.withColumn(
                "bucket", _bucket_at_depth(F.col("address"), F.lit(max_depth))
            )
            pending = store(
                salted_join(
                    bucketed,
                    oversized.select("bucket"),
                    ["bucket"],
                    "left_semi",
                    hot_keys,
                )
            )
        return materialize(
            _get_leaf_buckets(reduce(DataFrame.union, pass_results), max_bytes),
            "shard-directory",
        )


def assign_shards(documents: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``shard_id`` to every row, replacing any existing columns with those names.

    The shard id is the bucket id, except for overflowing buckets, which are split into pages with negative ids.
    A shard therefore exceeds the size limit only if it consists of a single oversized text.
    Duplicate rows are preserved, and rows with a null id are addressed by a hash of their text.
    """
    bucketed = _look_up_buckets(
        documents.select(F.struct("*").alias("row"), _hash_address().alias("address")),
        directory,
    )
    assigned = bucketed.filter(F.col("rows_per_page").isNull()).withColumn(
        "shard_id", F.col("bucket")
    )
    if not directory.filter(F.col("rows_per_page").isNotNull()).isEmpty():
        assigned = assigned.unionByName(
            _paginate_overflow(bucketed.filter(F.col("rows_per_page").isNotNull()))
        )
    output_row = (
        F.col("row")
        .withField("bucket", F.col("bucket"))
        .withField("shard_id", F.col("shard_id"))
    )
    return assigned.select(output_row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard to ``path/shards``, then write ``path/directory``, and read both back.

    Neither path may already exist. The directory is written last, so it serves as a completion marker.
    """
    directory = build_directory(documents, max_bytes)
    assigned = assign_shards(documents, directory)
    assigned.repartition("shard_id").write.partitionBy("shard_id").parquet(
        f"{path}/shards"
    )
    directory.write.parquet(f"{path}/directory")
    spark = documents.sparkSession
    return (
        spark.read.schema(assigned.schema).parquet(f"{path}/shards"),
        spark.read.schema(directory.schema).parquet(f"{path}/directory"),
    )


def _hash_address() -> Column:
    doc_id = F.col("doc_id").cast("long")
    hashed = F.when(doc_id.isNull(), F.xxhash64(text_or_empty())).otherwise(
        F.xxhash64(doc_id)
    )
    return F.shiftrightunsigned(hashed, 64 - ADDRESS_BITS).bitwiseOR(
        F.lit(1 << ADDRESS_BITS)
    )


def _bucket_at_depth(address: Column, depth: Column) -> Column:
    return F.call_function("shiftright", address, ADDRESS_BITS - depth)


def _compute_bucket_sizes(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute the size and ``splits`` flag of each non-empty bucket from ``min_depth`` through ``max_depth``."""
    deepest_buckets = rows.groupBy(
        _bucket_at_depth(F.col("address"), F.lit(max_depth))
    ).agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("largest"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    by_depth = deepest_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    return by_depth.groupBy(
        _bucket_at_depth(F.col("low"), F.col("depth")).alias("bucket"), "depth"
    ).agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        ((F.sum("n_bytes") > max_bytes) & (F.min("low") < F.max("high"))).alias(
            "splits"
        ),
    )


def _get_leaf_buckets(bucket_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the unsplit buckets among the root and the children of split buckets. A leaf may be empty."""
    bucket = F.col("bucket")
    children = bucket_sizes.filter("splits").select(
        F.explode(F.array(2 * bucket, 2 * bucket + 1)).alias("bucket")
    )
    candidates = children.union(bucket_sizes.filter(bucket == 1).select("bucket")).join(
        bucket_sizes, "bucket", "left"
    )
    rows_per_page = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("largest")))
    return candidates.filter(~F.col("splits").eqNullSafe(True)).select(
        "bucket",
        (F.length(F.bin(bucket)) - 1).alias("depth"),
        F.substring(F.bin(bucket), 2, ADDRESS_BITS).alias("prefix"),
        F.coalesce("n_docs", F.lit(0)).alias("n_docs"),
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        F.when(F.col("n_bytes") > max_bytes, rows_per_page).alias("rows_per_page"),
    )


def _look_up_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up ``bucket`` and ``rows_per_page`` for each ``row`` by its ``address``.

    Joins once on the address prefix at the minimum bucket depth, then filters the buckets under that prefix. There
    are few, since hashes are uniformly distributed. Materializing the lookup table lets AQE split a skewed join.
    """
    num_buckets, min_depth = directory.agg(F.count("*"), F.min("depth")).first()
    join_depth = F.lit(min_depth or 0)
    join_key = F.call_function(
        "shiftright", F.col("bucket"), F.col("depth") - join_depth
    ).alias("trunk")
    lookup = directory.groupBy(join_key).agg(
        F.collect_list(F.struct("bucket", "depth", "rows_per_page")).alias("below")
    )
    lookup = (
        F.broadcast(lookup)
        if num_buckets <= BROADCAST_BUCKETS
        else materialize(lookup, "shard-trunks")
    )
    joined = rows.withColumn(
        "trunk", _bucket_at_depth(F.col("address"), join_depth)
    ).join(lookup, "trunk")
    matches = F.filter(
        "below",
        lambda entry: entry["bucket"]
        == _bucket_at_depth(F.col("address"), entry["depth"]),
    )
    return joined.select("row", F.inline(matches)).drop("depth")


def _paginate_overflow(overflow: DataFrame) -> DataFrame:
    """Paginate rows per input partition, so a heavily duplicated id is not shuffled to a single task."""
    row_index = (
        F.row_number().over(
            Window.partitionBy("bucket", "task").orderBy(F.xxhash64("row.text"))
        )
        - 1
    )
    page_id = F.xxhash64(
        "bucket", "task", F.floor(row_index / F.col("rows_per_page"))
    ).bitwiseOR(F.lit(-1 << 63))
    paginated = overflow.withColumn("task", F.spark_partition_id()).withColumn(
        "shard_id", page_id
    )
    return materialize(paginated.drop("task"), "overflow-pages")
