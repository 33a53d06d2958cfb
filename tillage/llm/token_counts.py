"""Token counts through a cache of content digests.

A document's count is looked up under (tokenizer digest, content digest) in a
stored table. Only contents the table lacks are encoded, each distinct one once,
and their counts are appended, so a recrawl pays for new text alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.common import kept_by_worker, read_documents, tokenizer_file
from tillage.plans.store import path_for

CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens long"
# Texts handed to the tokenizer at once; bounds the ids held in memory.
ENCODE_ROWS = 64


def encoder(name: str, model: bytes):
    """Function from a list of texts to their token counts, for a .json or .model file."""
    if name.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def _count_misses(name: str, model: bytes, version: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker(encoder, name, model)
        for batch in batches:
            counts: list[int] = []
            for at in range(0, batch.num_rows, ENCODE_ROWS):
                counts += encode(batch.column("text").slice(at, ENCODE_ROWS).to_pylist())
            yield pa.record_batch(
                [
                    pa.array([version] * batch.num_rows, pa.binary()),
                    batch.column("content").cast(pa.binary()),
                    pa.array(counts, pa.int64()),
                ],
                names=["tokenizer", "content", "n_tokens"],
            )

    return count


def _cache(spark: SparkSession, path: str, version: bytes) -> DataFrame:
    """Stored counts of one tokenizer, one row for each content."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return (
        stored.where(F.col("tokenizer") == F.lit(version))
        .groupBy("content")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )


def count_tokens(
    docs: DataFrame,
    cache_path: str,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens) for each row of ``docs`` (doc_id, text).

    Null texts count as empty. Repeated rows and repeated ids keep a row each. No
    begin, end or other special tokens are added and nothing is truncated. Counts
    of contents that the cache at ``cache_path`` lacks are appended to it; an
    unfinished append leaves no rows, so a failed run can simply run again.
    """
    spark = docs.sparkSession
    model = tokenizer_file(tokenizer, tokenizer_dir)
    version = hashlib.sha256(model).digest()
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256))
    known = _cache(spark, cache_path, version)
    misses = (
        docs.select(content.alias("content"), text.alias("text"))
        .join(known, "content", "left_anti")
        .groupBy("content")
        .agg(F.first("text").alias("text"))
    )
    misses.mapInArrow(_count_misses(tokenizer, model, version), CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)
    keys = docs.select("doc_id", content.alias("content"), F.octet_length(text).alias("n_bytes"))
    return keys.join(_cache(spark, cache_path, version), "content").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "n_tokens"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context.

    The cache lies in the shared folder, one for each input folder, and later applications
    go on with it.
    """
    cache = path_for(spark, root, "token_counts")
    counts = count_tokens(read_documents(spark, root), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
