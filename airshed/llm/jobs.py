"""Ready-to-run corpus jobs: each reads the tables of one data folder and returns one row per result.

They take ``(spark, data_dir)``; the folder holds ``documents.parquet``
(``doc_id, text, lang, source, n_chars``), ``labels.parquet`` (``doc_id,
quality, toxic``) and ``embeddings.parquet`` (``vec_id, embedding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.bpe import encode
from airshed.llm.common import is_held_out, text_of
from airshed.llm.credentials import find_secrets
from airshed.llm.exact_dedup import find_copies
from airshed.llm.mixing import mix_sources
from airshed.llm.packing import pack
from airshed.llm.personal_data import find_personal_data
from airshed.llm.quality import score_quality, train_quality
from airshed.llm.simhash import near_duplicates
from airshed.llm.spans import count_kind, listing
from airshed.llm.token_counts import count_tokens, default_model
from airshed.llm.toxicity import score_toxicity, train_toxicity
from airshed.llm.vector_search import top_matches
from airshed.llm.whitening import usable, whiten
from airshed.sources.tables import read_table

# A text scoring less is rejected.  Low, since losing good text costs more than keeping some bad.
LEAST_QUALITY = 0.3
TOXIC = 0.5
CONTEXT_TOKENS = 4096


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each document in a training mix with given words per source."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), carry=("doc_id", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate", "source")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, by a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return _judged(scored.drop("text"), LEAST_QUALITY)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, and how many of them look live or copied from examples."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    secrets, base = F.col("secrets"), F.filter("secrets", lambda s: s["kind"] != "issued")
    return found.select(
        "doc_id",
        *[count_kind(secrets, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listing(base), 256).alias("base_sha256"),
        listing(secrets).alias("spans"),
        *[
            F.size(F.filter(secrets, lambda s: s["verdict"] == verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ],
        F.size(F.filter(secrets, lambda s: ~s["varied"])).cast("long").alias("n_unvaried"),
    )


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document and the sentences that offend, by a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return _judged(scored.select("doc_id", "toxicity.score", "toxicity.sentences"), TOXIC)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    rest = [c for c in scored.columns if c not in ("doc_id", "score")]
    predicted = (F.col("score") >= least).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted, *rest)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card, phone and account numbers in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, spans = find_personal_data(docs), F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"] != "iban")
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listing(base), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context of a model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, default_model())
    return counted.select(
        "doc_id",
        F.octet_length(text_of("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of every document's sequences, padded as little as possible."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(docs, keep_text=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of each document and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each text stays, white space aside."""
    return find_copies(read_table(spark, data_dir, "documents"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they give back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode(docs, decoded_into="decoded")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four whitened coordinates of each vector, its entries taken as 256ths rounded down."""
    vectors = read_table(spark, data_dir, "embeddings").where(usable("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("long"))
    found = whiten(vectors.select("vec_id", steps.alias("steps")), "steps", components=4)
    # Null where the sum does not fit a long.
    off = F.zip_with("steps", "sums", lambda x, s: F.try_subtract(F.try_multiply(F.col("fitted").cast("long"), x), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    parts = F.arrays_zip("whitened", "explained")
    rows = found.select("vec_id", F.col("fitted").cast("long").alias("n"), deviation.alias("deviation"), "identity_error",
                        F.posexplode(parts).alias("place", "part"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
