"""Queries that run each operator over its full input table with production settings.

Every query takes a SparkSession and a folder containing one ``<table>.parquet`` per table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from billrelay.llm import bpe, mixing, toxicity, whitening
from billrelay.llm.chat import format_conversations
from billrelay.llm.clustering import cluster_vectors
from billrelay.llm.decontamination import mark_leaks
from billrelay.llm.html_text import extract_content_blocks
from billrelay.llm.licenses import scan_notices
from billrelay.llm.matrices import quantize
from billrelay.llm.near_duplicates import group_near_duplicates
from billrelay.llm.sharding import assign_shards, find_duplicate_links
from billrelay.llm.token_store import read_tokens, write_tokens
from billrelay.llm.vector_search import is_finite_vector, top_k
from billrelay.llm.word_cache import vocabulary_path
from billrelay.runtime import new_scratch_path

SHARDS = 24
#: Per-document storage overhead in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 8
NEIGHBOURS = 5
QUERY_EVERY = 50
QUANTIZATION_STEPS = 256
#: License phrases whose exact matches are counted separately from other notices.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2
CLUSTERS = 40
DIMENSIONS = 64
CLUSTERING_ROUNDS = 5
CLUSTERING_SEED = 2
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
WHITENED_COMPONENTS = 16
WHITENING_STEPS = 64
WHITENING_OFFSET = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts. Shard row counts differ by at most one."""
    docs = read_table(spark, folder, "documents")
    content = coalesce("text", lit("")).cast("binary")
    metadata = docs.select(
        "doc_id",
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assignments = assign_shards(
        docs, find_duplicate_links(docs), SHARDS
    ).withColumnRenamed("doc_id", "placed_id")
    sharded = metadata.join(
        assignments, col("doc_id").eqNullSafe(col("placed_id"))
    ).drop("placed_id")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def _read_quantized_vectors(
    spark: SparkSession, folder: str, steps: int, offset: int = 0
) -> DataFrame:
    embeddings = read_table(spark, folder, "embeddings").filter(
        is_finite_vector("embedding")
    )
    return embeddings.select(
        "vec_id", quantize("embedding", steps, offset).alias("embedding")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    vectors = _read_quantized_vectors(spark, folder, QUANTIZATION_STEPS)
    return top_k(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the leaked items and their positions.

    Exact matches of items too short to indicate contamination are listed in ``short_items``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, read_table(spark, folder, "benchmark"))
    n_leaks = size("leaks").alias("n_leaks")
    return marked.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks, "leaks", "short_items"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of exact base phrase matches.

    ``score`` is the best notice's edit similarity, ``1 - edits / phrase length``, or 0 if there is no notice.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    scanned = read_table(spark, folder, "documents").select(
        "doc_id", scan_notices("text").alias("scan")
    )
    notices = col("scan.notices")
    base_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    similarities = transform(
        notices, lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    groups = group_near_duplicates(
        read_table(spark, folder, "documents"), count_links=False
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content, joining its blocks with a single space."""
    text = array_join(extract_content_blocks("html"), " ")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to a new token store, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, folder, "documents"),
        path,
        vocabulary_path(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    tokens = read_tokens(spark, path, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and SHA-256 digests of the ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(vocabulary_path(RANKS_FILE))
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    return encode_documents(read_table(spark, folder, "documents")).drop("ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the folder's labels, holding out one fold of documents for evaluation."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.fit(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of abusive clauses."""
    assessment = toxicity.assess("text", fit_toxicity(spark, folder))
    scored = read_table(spark, folder, "documents").select(
        "doc_id", assessment.alias("toxicity")
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("toxicity.clauses").alias("n_clauses"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as ChatML and report its role repairs and training spans."""
    return format_conversations(read_table(spark, folder, "conversations"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run five k-means iterations (k=40) and return each vector's cluster, distance, inertias and centroid digest."""
    vectors = _read_quantized_vectors(spark, folder, QUANTIZATION_STEPS)
    clustering = cluster_vectors(
        vectors, CLUSTERS, DIMENSIONS, CLUSTERING_ROUNDS, seed=CLUSTERING_SEED
    )
    centroids = lit(
        [",".join(map(str, centroid)) for centroid in clustering.centroids]
    ).cast("array<string>")
    return clustering.members.select(
        "*",
        lit(clustering.inertias)
        .cast("array<long>")[col("cluster")]
        .alias("cluster_inertia"),
        lit(clustering.inertia).cast("long").alias("inertia"),
        sha2(centroids[col("cluster")], 256).alias("centroid_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with cyclic source weights 1, 2 and 3."""
    measured = mixing.measure_documents(read_table(spark, folder, "documents"))
    mix = mixing.mix_sources(
        measured,
        mixing.assign_cyclic_weights(measured, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )
    return mix.per_document().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's whitened value on each of the top 16 principal components, with fit statistics.

    ``deviation`` is the exact squared distance to the mean, times n squared, or null on long overflow. Both it and
    ``whitened`` are null for vectors whose dimension differs from the fitted model's.
    """
    vectors = _read_quantized_vectors(spark, folder, WHITENING_STEPS, WHITENING_OFFSET)
    model = whitening.fit(vectors, WHITENED_COMPONENTS)
    n = lit(model.count).cast("long")
    sums = lit(list(map(str, model.sums))).try_cast("array<long>")
    diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    return (
        vectors.select(
            "vec_id",
            deviation.alias("deviation"),
            model.whiten("embedding").alias("values"),
        )
        .select(
            "*",
            posexplode(lit(model.explained.tolist()).cast("array<double>")).alias(
                "place", "explained"
            ),
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("values")[col("place")].alias("whitened"),
            "explained",
            lit(model.identity_error).alias("identity_error"),
        )
    )
