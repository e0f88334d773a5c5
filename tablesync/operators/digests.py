"""Compare two nearly identical tables using bucket digests, to avoid shuffling unchanged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.checksums import row_fingerprint
from tablesync.operators.changes import Comparison
from tablesync.operators.matching import Matching
from tablesync.operators.schemas import align_types, require_columns
from tablesync.sources.workspace import staged

# With 0.1% of rows changed, at most 3% of the buckets differ, regardless of table size.
_BUCKET_ROWS = 32
_MIN_BUCKETS = 1 << 16


def compare_by_digest(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> Comparison:
    """Compare all source columns, skipping buckets that are identical on both sides.

    Rows are hashed into buckets by their unique key. If a bucket has the same rows on both sides,
    their fingerprints XOR to zero; otherwise they do not, barring a 64-bit hash collision.
    """
    columns = source.columns
    require_columns(target, columns, "target")
    source, target = align_types(source, target.select(*columns), columns)
    num_buckets = max(source.count() // _BUCKET_ROWS, _MIN_BUCKETS)
    bucket_id = F.pmod(row_fingerprint(source, keys), F.lit(num_buckets))
    changed_buckets = staged(
        source.union(target)
        .groupBy(bucket_id.alias("_bucket"))
        .agg(F.bit_xor(row_fingerprint(source, columns)).alias("_residue"))
        .where(F.col("_residue") != 0)
        .select("_bucket")
    )
    source, target = (
        df.join(changed_buckets, bucket_id == F.col("_bucket"), "left_semi")
        for df in (source, target)
    )
    return Comparison(source, target, Matching(keys))
