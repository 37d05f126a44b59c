"""The corpus operators applied to whole tables; each query takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillroll.llm.language import fit_languages, identify_languages
from tillroll.llm.lengths import context_limits, length_histogram
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.packing import pack_pieces, token_pieces
from tillroll.llm.phrases import collocations
from tillroll.llm.privacy import KINDS, describe_spans, find_personal_data
from tillroll.llm.quality import judge_documents
from tillroll.llm.sharding import shard_documents
from tillroll.llm.tables import read_table
from tillroll.llm.token_store import read_token_store, write_token_store
from tillroll.llm.tokens import tokenizer_file
from tillroll.llm.whitening import fit_whitening, fixed_point, identity_error, whiten
from tillroll.session import job_dir


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document: doc_id, size, source_size, target, taken."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    rows = mixed.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard (null)."""
    sharded = shard_documents(read_table(spark, folder, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its near-duplicates: doc_id, class_id."""
    return near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it is kept."""
    return judge_documents(read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: a count for each kind, a digest of those spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    by_form = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *(n.alias(f"n_{kind}") for n, kind in zip(counts, KINDS, strict=True)), F.sha2(describe_spans(by_form), 256).alias("base_sha256"), describe_spans(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them: doc_id, held_out, lang_pred, score."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_languages(docs.filter(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    return identify_languages(docs, model, ("doc_id", "held_out"))


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back through the index: doc_id, start, n_tokens, ids_crc32."""
    path = f"{job_dir(spark, 'token-store', fresh=True)}/ids"
    write_token_store(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_store(spark, path, with_ids=False)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one: query_id, rank, vec_id, score."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def context_limit_costs(spark: SparkSession, folder: str) -> DataFrame:
    """For every encoded length and every power of two up to a million as a context limit: documents and tokens kept, cut and beyond."""
    histogram = length_histogram(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return context_limits(histogram, [2**k for k in range(7, 21)])


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight leading components, one row for each, with how far it lies from the mean."""
    rows = fixed_point(read_table(spark, folder, "embeddings"))
    model = fit_whitening(rows)
    sums = F.array(*map(F.lit, model.sums.tolist())).cast("array<long>")
    shares = F.array(*map(F.lit, (model.values / (model.trace or 1)).tolist())).cast("array<double>")
    apart = F.zip_with("x", sums, lambda x, s: (model.n * x - s) * (model.n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation")
    placed = whiten(rows, model).select("vec_id", deviation, F.posexplode("whitened").alias("place", "whitened"))
    component = F.col("place") + 1
    return placed.select(
        "vec_id",
        component.alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations(read_table(spark, folder, "documents"))
