"""The text jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import clustering, credentials, decontamination, language_id, packing, personal_data, source_mix, token_counts, token_files, toxicity, vector_search, whitening
from cartcast.llm.common import fold, read_table, tokenizer_file
from cartcast.session import new_output_dir

END_OF_TEXT = 2


def compressed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as coded token files and describe them as read back."""
    path = new_output_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_token_files(spark, path)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 takes from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    mixed = source_mix.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the rules' spans, all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.col("rule_sha256").alias("base_sha256"), "spans")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the rules' spans, all spans."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("rule_spans", 256).alias("base_sha256"), "spans")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), fold(F.col("doc_id"), 5) != 0)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs, fold(F.col("doc_id"), 3) != 1, tokenizer_file("piece_bpe_32k.model"))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training windows of 4,096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the vectors with 64 components, after five rounds."""
    clustered, centroids = clustering.cluster_vectors(read_table(spark, folder, "embeddings"))
    return clustering.with_inertia(clustered, centroids)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along their 32 leading components, with unit variance."""
    whitened, fit = whitening.whiten(read_table(spark, folder, "embeddings"))
    if fit is None:
        return whitened.selectExpr("vec_id", "component", "0L n", "deviation", "whitened", "0D explained", "0D identity_error")
    shares = F.lit((fit.variances / fit.total_variance).tolist())
    error = whitening.identity_error(whitened, len(fit.variances))
    return whitened.select("vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("component") - 1].alias("explained"), F.lit(error).alias("identity_error"))
