"""The corpus jobs over a folder of Parquet tables: ``job(spark, base)`` returns one digest row per result of an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import chat, decontamination, interactions, language, merkle, ngram_join, packing, personal_data, quality, sharding, token_counts, toxicity, urls
from martlet.sources.store import checkpointed


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the last third."""
    docs = table(spark, base, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model, ["doc_id", held_out.alias("held_out")])


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them; ``held_out`` marks the last quarter.

    ``predicted`` applies one threshold to all; ``toxic`` that of the document's language.
    """
    docs = table(spark, base, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    labels = table(spark, base, "labels").select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    model = toxicity.fit(docs.where(~held_out), lang="lang", key="doc_id", labels=labels)
    scored = toxicity.score(docs, model, ["doc_id", held_out.alias("held_out")], lang="lang")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.OPERATING_POINT).cast("int").alias("predicted"), "toxic")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document, whether it fails the fixed rules (too short, mostly repeats), and whether it is kept."""
    measured = checkpointed(quality.measure(table(spark, base, "documents"), ["doc_id", "lang", "source"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.judge(measured, failed).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans whose form is proof enough, and all spans."""
    found = personal_data.find(table(spark, base, "documents"), ["doc_id"])
    certain = F.filter("spans", lambda s: (s["rank"] < len(personal_data.CERTAIN)) & s["strict"])
    counts = [personal_data.count_of(kind, F.col("certain")).alias(f"n_{kind}") for kind in personal_data.CERTAIN]
    digest = F.sha2(personal_data.written(F.col("certain")).cast("binary"), 256).alias("base_sha256")
    return found.withColumn("certain", certain).select("doc_id", *counts, digest, personal_data.written(F.col("spans")).alias("spans"))


#: The addresses that this crawl takes and refuses by name.
SITE_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether the URL of every page is allowed, by SITE_RULES or else by what they have in common."""
    return urls.judge(table(spark, base, "pages"), SITE_RULES, ["page_id"])


def masked_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document as it is and after its personal data is masked, encoding only what the masks touch."""
    counted = token_counts.count_tokens(table(spark, base, "documents"), ["doc_id", "text"])
    tags = F.array(*[F.lit(f"<{k.upper()}>") for k in personal_data.KINDS])
    strict = F.filter(personal_data.candidates(F.col("text")), lambda s: s["strict"])
    apart = personal_data.without_overlaps(strict)
    edits = F.transform(apart, lambda s: F.struct(s["start"].cast("long").alias("start"), s["end"].cast("long").alias("end"), F.get(tags, s["rank"]).alias("text")))
    return token_counts.apply_edits(counted.withColumn("edits", edits), ["doc_id"])


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """24 shards of all documents with nearly equal bytes, tokens and rows."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    placed = sharding.assign(table(spark, base, "documents"), 24, ["doc_id", crc])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with a checksum of the ids of each piece."""
    pieces = packing.pack(table(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that links lead through, where linked ones share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(table(spark, base, "documents"), ngram_join.Similarity(percent=90, width=3))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Where an item of the benchmark occurs in a document, up to a fifth of its words changed."""
    return decontamination.matches(table(spark, base, "documents"), table(spark, base, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What is read back from the training text of every conversation: its turns, the assistant's texts, and digests of both."""
    return chat.digests(chat.formatted(conversations))


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_checks(docs: DataFrame, received: str = "received") -> DataFrame:
    """The manifest of all documents, and whether each is proven to be in it with ``received`` in place of its text."""
    copy = merkle.leaf([*MANIFEST_COLUMNS[:-1], received]).alias("received")
    found = merkle.manifest(docs, MANIFEST_COLUMNS, keep=[copy])
    out = found.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest(F.col("witness")).alias("proof_sha256"), merkle.folded(F.col("received"), F.col("witness")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five document filters removes at each step of every order, per source."""
    return interactions.audit(interactions.document_failures(table(spark, base, "documents"), table(spark, base, "labels")), "ABCDE")
