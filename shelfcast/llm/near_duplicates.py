"""Near-duplicate clustering with MinHash LSH, without materializing each bucket's candidate pairs.

Documents with identical shingle sets are deduplicated first. The rest are hashed into one bucket per band. Documents
connected through shared buckets form a *neighbourhood*, and near-duplicate links never cross neighbourhoods. Each
text is shuffled to its neighbourhood once, where a task emits one link per merged document.

A neighbourhood that is too large for one task is partitioned, and its most central document is replicated to every
partition. This resolves a large cluster of highly similar documents in linear time. An exact pass then handles the
unresolved candidates: documents with too many unique shingles are pruned, and buckets that still span multiple
components are split into blocks that are compared pairwise.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_udf
from shelfcast.llm.frames import filter_by_doc_ids, unwrap_rows, wrap_rows
from shelfcast.llm.minhash import SKETCH_SCHEMA, MinHash
from shelfcast.llm.stars import star_components
from shelfcast.operators.skew import join_lookup, first_per_key, salted_join
from shelfcast.session import run_concurrently
from shelfcast.storage.tables import materialize_to_storage

# Target number of documents per task. Long documents count as one per SHINGLES_PER_DOCUMENT shingles.
DOCUMENTS_PER_TASK = 256
SHINGLES_PER_DOCUMENT = 4096

_LINKS_SCHEMA = "a bigint, b bigint"


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    task_documents: int = DOCUMENTS_PER_TASK,
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Null texts and
    texts without words match nothing. Rows with a null id also match nothing and are kept. Rows that share an id are
    treated as one document with the links of all their texts. ``task_documents`` affects task size, never the result.
    """
    minhash = minhash or MinHash()
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    with_sketch = docs.select(
        "doc_id",
        text_udf(minhash.sketches, SKETCH_SCHEMA, 1 << 20)("text").alias("sketch"),
    )
    sketches = materialize_to_storage(
        with_sketch.select("doc_id", "sketch.*"), "sketches"
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = materialize_to_storage(
        _deduplicate_sketches(valid_sketches), "distinct-sets"
    )
    exact_links, members = run_concurrently(
        docs.sparkSession,
        lambda: materialize_to_storage(
            _find_exact_duplicates(valid_sketches, distinct_sketches), "copies"
        ),
        lambda: materialize_to_storage(
            _find_shared_buckets(distinct_sketches, task_documents), "buckets"
        ),
    )

    candidates = materialize_to_storage(_with_neighbourhoods(members), "neighbourhoods")
    texts = materialize_to_storage(
        filter_by_doc_ids(docs, candidates.select("doc_id"), "semi"), "suspect-texts"
    )
    components = star_components(
        _link_within_partitions(candidates, texts, minhash).union(exact_links)
    )

    partitioned = candidates.filter("parts > 1")
    if not partitioned.isEmpty():
        unresolved = _find_unresolved_candidates(
            _with_component_id(members.join(partitioned, "doc_id", "semi"), components),
            texts,
            minhash,
        )
        components = star_components(
            components.union(_link_blocks(unresolved, texts, minhash))
        )
    grouped = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged. Rows that share an id are deduplicated."""
    id_counts = group_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    flagged_ids = materialize_to_storage(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "dropped-ids"
    )
    unique_docs = filter_by_doc_ids(docs, flagged_ids.select("doc_id"), "anti")
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicates = wrap_rows(
        filter_by_doc_ids(docs, duplicate_ids, "semi"),
        doc_id=F.col("doc_id"),
        order=F.xxhash64("text"),
    )
    return unique_docs.union(
        unwrap_rows(first_per_key(duplicates, ["doc_id"], "order"))
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, with its smallest ``doc_id`` and its row count as ``copies``."""
    sketch_cols = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    return sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *sketch_cols
    )


def _find_exact_duplicates(
    sketches: DataFrame, distinct_sketches: DataFrame
) -> DataFrame:
    duplicated = distinct_sketches.filter("copies > 1").select(
        "set_digest", "copies", F.col("doc_id").alias("original")
    )
    links = join_lookup(
        sketches.select("doc_id", "set_digest"),
        duplicated,
        ["set_digest"],
        spread="doc_id",
        size="copies",
    )
    return links.select("doc_id", "original").filter("doc_id != original")


def _find_shared_buckets(
    distinct_sketches: DataFrame, task_documents: int
) -> DataFrame:
    """Return one row per member of each multi-document bucket. ``load`` is the document's fraction of task capacity."""
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / SHINGLES_PER_DOCUMENT)
    # Decimal sums are order-independent, which keeps partition assignment deterministic across task retries.
    load = F.least(F.lit(1.0), weight / task_documents).cast("decimal(7, 6)")
    members = distinct_sketches.select(
        "doc_id", load.alias("load"), F.posexplode("buckets").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    # The number of shared buckets grows with the corpus, so always use a shuffle join.
    shared_buckets = materialize_to_storage(
        buckets.filter("size > 1"), "shared-buckets"
    )
    return salted_join(
        members, shared_buckets, ["bucket"], spread="doc_id", size="size"
    )


def _with_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return each candidate with its neighbourhood's id, partition count (``parts``) and ``centre`` document."""
    docs = members.groupBy("doc_id").agg(
        F.max("load").alias("load"), F.sum("size").alias("company")
    )
    docs = _with_component_id(docs, star_components(members.select("doc_id", "first")))
    docs = docs.withColumnRenamed("component_id", "neighbourhood")
    neighbourhoods = docs.groupBy("neighbourhood").agg(
        F.ceil(F.sum("load")).cast("int").alias("parts"),
        F.max_by("doc_id", F.struct("company", "doc_id")).alias("centre"),
        F.count("*").alias("size"),
    )
    candidates = join_lookup(
        docs, neighbourhoods, ["neighbourhood"], spread="doc_id", size="size"
    )
    return candidates.select("doc_id", "neighbourhood", "parts", "centre")


def _link_within_partitions(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def link_partition(rows: pa.Table) -> pa.Table:
        return _compute_merge_links(minhash, rows["text"], rows["doc_id"])

    is_replicated = (F.col("doc_id") == F.col("centre")) & (F.col("parts") > 1)
    partitioned = (
        candidates.filter(~is_replicated)
        .join(texts, "doc_id")
        .withColumn("part", _hash_partition_id(F.col("parts")))
    )
    replicated = _replicate_to_partitions(
        candidates.filter(is_replicated).join(texts, "doc_id")
    )
    task_rows = partitioned.unionByName(replicated).select(
        "neighbourhood", "part", "doc_id", "text"
    )
    return task_rows.groupBy("neighbourhood", "part").applyInArrow(
        link_partition, _LINKS_SCHEMA
    )


def _replicate_to_partitions(centres: DataFrame) -> DataFrame:
    """Replicate each row to every ``part``. Explode in two stages so no single task writes all of a row's replicas."""
    num_partitions = int(centres.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.col("part")
    last = F.col("parts") - 1
    step = F.ceil(F.sqrt("parts")).cast("int")
    return (
        centres.withColumn("part", F.explode(F.sequence(F.lit(0), last, step)))
        .repartition(num_partitions, "neighbourhood", "part")
        .withColumn(
            "part", F.explode(F.sequence(first, F.least(first + step - 1, last)))
        )
    )


def _find_unresolved_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members of buckets that span multiple components, pruning those that can't reach the threshold.

    A shingle unique to one candidate can't be in any intersection, so a document's fraction of non-unique shingles
    is an upper bound on its Jaccard similarity. If that is below the threshold, the document has no match, however
    much boilerplate it shares.
    """
    buckets = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_open")
    )
    members = materialize_to_storage(
        join_lookup(
            members, buckets.filter("is_open"), ["bucket"], "doc_id", "left_semi"
        ),
        "open-buckets",
    )
    shingles = text_udf(minhash.shingle_lists, "array<bigint>")("text").alias("set")
    sets = texts.join(members, "doc_id", "semi").select(
        "doc_id", F.xxhash64("text").alias("version"), shingles
    )
    doc_frequencies = (
        sets.select(
            "doc_id",
            "version",
            F.size("set").alias("size"),
            F.explode_outer("set").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.first(name).alias(name) for name in ("doc_id", "version", "size"))
        )
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id", "version", "size")
        .count()
    )
    scaled_max_overlap = (
        F.col("size") - F.col("count")
    ) * minhash.threshold.denominator
    pruned = unique_counts.filter(
        scaled_max_overlap < F.col("size").cast("bigint") * minhash.threshold.numerator
    )
    candidates = sets.select("doc_id", "version").join(
        pruned, ["doc_id", "version"], "anti"
    )
    return materialize_to_storage(
        members.join(candidates, "doc_id", "semi"), "unsettled"
    )


def _link_blocks(members: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare each bucket's blocks pairwise, skipping pairs within its largest component, which is already merged."""

    def link_block_pair(rows: pa.Table) -> pa.Table:
        group_key = rows.select(["band", "left", "right"]).slice(0, 1).to_pylist()[0]
        sides = (
            None
            if group_key["left"] == group_key["right"]
            else rows["block"].to_numpy()
        )
        return _compute_merge_links(
            minhash,
            rows["text"],
            rows["component_id"],
            sides=sides,
            band=group_key["band"],
        )

    component_loads = members.groupBy("bucket", "component_id").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("core"),
        F.ceil(F.max("load")).cast("int").alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("other_blocks"),
    )
    in_core = F.col("component_id") == F.col("core")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(in_core, other_blocks + _hash_partition_id(core_blocks)).otherwise(
        _hash_partition_id(other_blocks)
    )
    num_block_pairs = F.when(in_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    task_rows = (
        join_lookup(
            members, buckets.filter(other_blocks > 0), ["bucket"], spread="doc_id"
        )
        .select(
            "doc_id",
            "component_id",
            "bucket",
            "band",
            block.alias("block"),
            num_block_pairs.alias("partners"),
        )
        .join(texts, "doc_id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
    )
    return task_rows.groupBy("bucket", "band", "left", "right").applyInArrow(
        link_block_pair, _LINKS_SCHEMA
    )


def _with_component_id(docs: DataFrame, components: DataFrame) -> DataFrame:
    return docs.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_partitions).cast("int")


def _compute_merge_links(
    minhash: MinHash,
    texts: pa.ChunkedArray,
    components: pa.ChunkedArray,
    **merge_kwargs
) -> pa.Table:
    """Link each merged component to its new id. The links are independent of row order, so retries are deterministic."""
    old_ids = components.to_numpy()
    new_ids = minhash.merge_linked(texts.combine_chunks(), old_ids, **merge_kwargs)
    return pa.table({"a": old_ids, "b": new_ids}).filter(old_ids != new_ids)
