"""The corpus operators applied to whole tables, one function per job.

``tables_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``conversations``
as Parquet.  Jobs that learn do so from part of the documents, chosen by a
checksum of the id, and mark the others as ``held_out``, so accuracy can be
measured on their result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mailtrail.llm import (bit_slices, bpe, chat, clustering, exact_copies, graph_search, language, packing, pii, quality, simhash, toxicity,
                           vector_codes)
from mailtrail.session import new_work_dir

#: DuckDB SQL that states the result of :func:`identical_documents`.
IDENTICAL_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(_fold("doc_id", 5) != 0))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th vector, by cosine."""
    return graph_search.nearest(_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in 2 bits or fewer."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Checksums of conversations and of the text under their loss mask, read back from the formatted sequences."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for conv_id, formatted, loss in batch[["conv_id", "formatted", "loss"]].itertuples(index=False):
                conv_id = None if pd.isna(conv_id) else conv_id
                if state is None or conv_id != current:
                    if state is not None:
                        out.append(close(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn, said in zip(formatted, loss):
                    role, text = chat.parse_turn(turn)
                    said = chat.unescape(said)
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    state[2] += len(said)
                    state[3].update(said.encode())
                    state[4] += len(turn)
            yield frame(out)
        if state is not None:
            yield frame([close(current, state)])

    close = lambda conv_id, s: (conv_id, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4])
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    frame = lambda out: pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
    read = chat.read_conversations(chat.format_conversations(rows))
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, and whether to keep it."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", "quality_score").withColumn("keep", F.col("quality_score") >= 0.5)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; the counts and the checksum are of the plain ones."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = pii.with_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii.plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(written(F.col("pii.plain")), 256).alias("base_sha256"),
                        written(F.col("pii.all")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where((_fold("doc_id", 3) != 1) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.with_toxicity(docs, model).select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every 50th quantised vector."""
    return bit_slices.highest_products(_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    coded = bpe.round_trip(_table(spark, tables_dir, "documents"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of 4 bytes, the error this makes, also summed over its label, and a checksum of the codebooks."""
    rows = _table(spark, tables_dir, "embeddings")
    books = vector_codes.fit_codebooks(rows)
    folder = new_work_dir(spark, "vector_codes")
    rows.select("vec_id", "label", vector_codes.encoded(F.col("embedding"), books).alias("found")).where("found is not null").write.parquet(folder)
    coded = spark.read.parquet(folder).select("vec_id", "label", "found.*")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(_checksum(books)).alias("codebooks_sha256"))


def _checksum(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, of which that with the largest id is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    found = exact_copies.equal_texts(docs, largest=True, carried=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector among 8, its squared distance, the sums of these, and a checksum of the centroid."""
    found, centroids = clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    sums = {r.cluster: r.s for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}  # one row per cluster
    known = [(i, sums.get(i, 0), sum(sums.values()), _checksum(c)) for i, c in enumerate(centroids)]
    of_cluster = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
