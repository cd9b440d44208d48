"""Ready-made runs of the corpus operators: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import chat, line_quality, quality_classifier, toxicity
from aerolake.llm.centroids import cluster_vectors
from aerolake.llm.common import held_out, read_table
from aerolake.llm.fingerprints import fingerprint, likeness
from aerolake.llm.mixing import mix_sources
from aerolake.llm.near_dedup import near_duplicate_classes
from aerolake.llm.nearest import nearest_neighbours
from aerolake.llm.packing import pack_documents
from aerolake.llm.repeated_spans import remove_repeated_spans
from aerolake.llm.secrets import KINDS, find_secrets, train_secret_model
from aerolake.llm.successors import with_next_row
from aerolake.llm.whitening import whiten_vectors


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands once sources are mixed by the square root of their size."""
    return mix_sources(read_table(spark, root, "documents").select("doc_id", "source"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which training sequence each piece of each document goes to, and where in it."""
    packed = pack_documents(read_table(spark, root, "documents"))
    return packed.select("sequence_id", F.explode("pieces").alias("p")).select("p.*", "sequence_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = line_quality.train_line_model(documents, read_table(spark, root, "labels"))
    return line_quality.judge_quality(documents, model).select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without passages that occur elsewhere."""
    return remove_repeated_spans(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(documents, train_secret_model(documents)).drop("text")
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *map(counted, range(3)), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_classifier.train_quality(documents, read_table(spark, root, "labels"))
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what was read."""
    done = chat.format_reply_trees(chat.conversations_as_trees(conversations)).withColumn(
        "turns", chat.read_turns(F.col("formatted"))).withColumn(
        "loss", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, and its worst sentence."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(documents, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.n_sentences", "toxicity.n_toxic", "toxicity.worst_start", "toxicity.worst_end", "toxicity.worst_score")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far each document's fingerprint follows an edit of half its text.

    The second half of each text is overwritten with the beginning of the next document.  The fingerprint is
    compared with that of the edited text, which shares a half, and with that of the next document.
    """
    documents = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_row(documents.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", "text")
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("next"),
                         F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next.text", F.lit(1), half)).alias("edited"))
    done = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         fingerprint(F.col("edited")).alias("edited_fingerprint"), "next")
    return done.select(*done.columns[:-1], likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of sixteen centroids to each vector, and how tight the clusters are."""
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector along the eight strongest directions of all vectors, at unit variance."""
    found = whiten_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))  # null where 64 bits do not hold it
