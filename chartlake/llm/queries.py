"""The corpus operators applied to an export with ``documents``, ``labels`` and ``embeddings``.

Token ids and texts are reported as digests, which keeps results small enough to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    backoff,
    byte_bpe,
    minhash,
    packing,
    quality,
    range_join,
    repeats,
)
from chartlake.llm.chunks import TOKEN_ID_DTYPE, tokenizer_file
from chartlake.llm.collocations import mine_collocations
from chartlake.llm.permutation_index import build_index
from chartlake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from chartlake.llm.token_counts import count_tokens
from chartlake.llm.token_store import read_token_store, write_token_store
from chartlake.llm.word_tokens import WordTokenizer
from chartlake.sources.exports import export_path
from chartlake.sources.scratch import new_folder

SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(export_path(data_dir, table))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents and classify all, with ``source`` as host, ``lang`` as path."""
    model = quality.train_text_model(docs, labels)
    return quality.classify_documents(
        docs, model, host=F.col("source"), path=F.col("lang")
    )


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that :func:`classify_quality` marks as kept."""
    model = quality.train_text_model(docs, labels)
    return quality.filter_documents(
        docs, model, host=F.col("source"), path=F.col("lang")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and checksum.

    The document limit equals the token limit, so only the token count constrains a sequence.
    """
    capacity = packing.Capacity(tokens=SEQUENCE_TOKENS, documents=SEQUENCE_TOKENS)
    return packing.pack_pieces(_pieces(docs).drop("ids"), capacity)


def build_sequences(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Assemble the token id sequences for ``docs`` from :func:`pack_documents` placements."""
    join_keys = ["doc_id", "piece", "ids_crc32"]
    tokens = _pieces(docs).select(*join_keys, "ids").dropDuplicates(join_keys)
    return packing.assemble_sequences(placements.join(tokens.hint("merge"), join_keys))


def _pieces(docs: DataFrame) -> DataFrame:
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"), end_id=0)
    pieces = packing.split_into_token_pieces(docs, tokenizer, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.near_duplicate_groups(docs, minhash.MinMaxHashing(shingle_words=2))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    docs = read_table(spark, data_dir, "documents")
    ranks_file = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(docs, ranks_file, round_trip=True)
    return encoded.select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group within its label, at cosine similarity 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return range_join.near_duplicate_vectors(embeddings, threshold=0.98)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether each document is suitable for training."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, read_table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model built from the whole corpus."""
    return backoff.score_corpus(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return (
        build_index(embeddings)
        .tuned()
        .search(embeddings.filter(F.col("vec_id") % 20 == 0), k=20)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a new token store, then read back and summarize them."""
    store_dir = new_folder(spark, "tokens")
    tokenizer = WordTokenizer(tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_store(read_table(spark, data_dir, "documents"), tokenizer, store_dir)
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 1024-token context."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations of two to four words for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with pattern match counts and a digest."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_findings(filter_findings(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
        F.array_max("findings.bits").alias("max_bits"),
    )
