"""Near-duplicate detection by MinHash LSH with sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

1. Compute a MinHash signature for every text and deduplicate texts with identical shingle sets.
2. Treat texts that share a band as candidate pairs. Compare their signatures in batches, pruning a pair as soon as
   its posterior probability of being similar is negligible. The remaining pairs connect into *candidate groups*.
3. Fetch the texts of those candidates only, once each, and verify the pairs in each group on their full shingle sets.

Neither comparison step materializes all pairs in a bucket, and pairs that are already connected are skipped.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, first, greatest, lit
from pyspark.sql.types import StructType

from cupel.llm.frames import column, join_narrow, materialize_to_scratch
from cupel.llm.linking import find_components, find_spanning_edges
from cupel.llm.minhash import ExactTest, SignatureTest, min_matches_per_round, sign
from cupel.llm.words import iter_slices
from cupel.operators.skew import skewed_join
from cupel.scratch import create_scratch_folder, scratch_scope


class TileSize(NamedTuple):
    """Limits on how much data one task compares at a time. They do not affect the result."""

    documents: int = 1024
    shingles: int = 400_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    rows_per_band: int = 5,
    miss_probability: float = 1e-6,
    tile: TileSize = TileSize(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents match if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least the
    threshold. A text shorter than a shingle counts as one shingle; a null text or one without words matches nothing.
    Rows with the same id form one document, which can match through any of its texts. A row with a null id matches
    nothing and is kept. Other columns are dropped.

    Args:
        bands, rows_per_band: A pair of similarity ``s`` shares no band with probability ``(1 - s**rows)**bands``,
            which by default is 3 in a million at 0.8 and falls steeply above it.
        miss_probability: The posterior probability of being similar, summed over all comparison rounds, at which a
            pair may be pruned.
        id_column: An integer column.

    Returns:
        One row per input row, with its id, ``n_shingles``, ``component_id`` (the smallest id in its connected
        component) and ``kept``.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, rows_per_band) < 1:
        raise ValueError(
            "the threshold lies between 0 and 1, and shingles, bands and rows count at least 1"
        )
    min_matches = min_matches_per_round(
        bands * rows_per_band, threshold, miss_probability
    )

    def compute_signatures(texts: DataFrame, schema: str) -> DataFrame:
        columns = StructType.fromDDL(schema).names

        def minhash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_slices(batches, "text"):
                signatures = sign(rows["text"], shingle_words, bands, rows_per_band)
                yield from pa.table(
                    {"id": rows["id"], "text": rows["text"], **signatures}
                ).select(columns).to_batches()

        return materialize_to_scratch(texts.mapInArrow(minhash_partition, schema))

    def build_signature_test(rows: pa.Table) -> SignatureTest:
        return SignatureTest(rows["signature"], min_matches)

    def build_exact_test(rows: pa.Table) -> ExactTest:
        return ExactTest(
            rows["text"], shingle_words, threshold, build_signature_test(rows)
        )

    texts = docs.select(column(id_column).cast("long"), column(text_column)).toDF(
        "id", "text"
    )
    output_folder = create_scratch_folder(docs.sparkSession)
    with scratch_scope():
        signatures = compute_signatures(
            texts,
            "id long, n_shingles long, digest binary, buckets array<long>, signature binary",
        )
        unique_docs, duplicate_edges = _split_exact_duplicates(
            signatures.filter(col("id").isNotNull() & (col("n_shingles") > 0))
        )

        min_load = lit(1 / tile.documents)
        banded = unique_docs.select(
            explode("buckets").alias("group"), "id", min_load.alias("load")
        )
        candidates = find_components(
            find_spanning_edges(
                banded, unique_docs.select("id", "signature"), build_signature_test
            )
        )
        candidate_groups = candidates.union(
            candidates.select("component", "component").distinct()
        ).toDF("id", "group")
        load = greatest(col("n_shingles") / tile.shingles, min_load).alias("load")
        members = materialize_to_scratch(
            unique_docs.join(candidate_groups, "id").select("group", "id", load)
        )

        candidate_texts = join_narrow(
            texts, members.select("id"), "id", "left_semi"
        ).distinct()
        payloads = compute_signatures(
            candidate_texts, "id long, signature binary, text string"
        )
        components = find_components(
            find_spanning_edges(members, payloads, build_exact_test).union(
                duplicate_edges
            )
        )

        component = coalesce("component", "id")
        labelled = signatures.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).select(
            "id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize_to_scratch(labelled, output_folder).withColumnRenamed(
            "id", id_column
        )


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per distinct shingle set, keyed by its smallest id, and edges from its duplicates to that id."""
    first_values = [
        first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    ]
    unique_docs = materialize_to_scratch(
        signatures.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("rows"), *first_values
        )
    )
    duplicate_roots = materialize_to_scratch(
        unique_docs.filter(col("rows") > 1).select("digest", col("id").alias("root"))
    )
    return unique_docs, skewed_join(
        signatures.select("digest", "id"), duplicate_roots, "digest"
    ).select("id", "root")
