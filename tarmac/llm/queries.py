"""The text operators over the tables of one folder.

Each function takes a session and the folder and reads whole tables.
Vocabularies are found in the folder that the setting TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import fertility, html_text, jaccard_join, packing, pii, repeats, sharding, token_counts, toxicity, url_filter, vector_codes, vector_search, word_table
from tarmac.llm.chunks import tokenizer_file
from tarmac.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: Sites that are blocked or allowed as a whole: host, beginning of the path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return pii.find(read_table(spark, root, "documents"), keep=["doc_id"])


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return fertility.apply_rules(read_table(spark, root, "documents"), tokenizer_file(PIECE_MODEL), keep=["doc_id", "lang"]).drop("lang")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels teach nothing."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    lexicon = toxicity.learn(docs, read_table(spark, root, "labels").where(~held_out()))
    return toxicity.score(docs, lexicon, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best other vectors for every vector whose id is divisible by 50."""
    return vector_search.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group under links of 90 % or more shared three-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read_table(spark, root, "pages"), keep=["page_id", "url"])


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_VOCABULARY)
    encoded = word_table.encode(read_table(spark, root, "documents"), path)
    return word_table.decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY), keep=["doc_id"])


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes."""
    placed = sharding.shard(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces placed in sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(WORD_VOCABULARY), 2048)


def repeat_summary(docs: DataFrame) -> DataFrame:
    """Number of repeating stretches of each document, the longest one, and digests of all and of the collapsed text."""
    found = repeats.find(docs, keep=["doc_id"])
    longest = F.array_max(F.transform("repeats", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("repeats", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("repeats").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for each vector, with its error and a digest of the codebooks."""
    codes, codebooks = vector_codes.encode(read_table(spark, root, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by site rules and a vocabulary."""
    return url_filter.judge(read_table(spark, root, "pages"), SITE_RULES, keep=["page_id"]).drop("terms")
