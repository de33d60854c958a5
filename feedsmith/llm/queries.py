"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads whole tables and returns one
row per document, page, query or piece.  Texts are reported by checksums where
that is enough to compare runs."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.host_rules import MEASURES, judge_by_host
from feedsmith.llm.language import identify_languages
from feedsmith.llm.main_text import main_texts
from feedsmith.llm.mixing import mix_sources, words_taken
from feedsmith.llm.near_duplicates import near_duplicate_groups
from feedsmith.llm.nearest import nearest_neighbours
from feedsmith.llm.packing import pack_documents
from feedsmith.llm.periodic_runs import periodic_runs
from feedsmith.llm.repeated_passages import remove_repeated_passages
from feedsmith.llm.shards import shuffle_into_shards
from feedsmith.llm.surrogates import replace_personal_data
from feedsmith.llm.token_files import read_token_files, write_token_files
from feedsmith.llm.whitening import fit_whitening, is_complete, whiten
from feedsmith.session import work_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@cache
def _passing_key() -> str:
    return secrets.token_hex(16)


def surrogate_key() -> str:
    """The secret that surrogates derive from, ``SURROGATE_KEY``.  Where it is
    unset, one that nobody learns and that ends with this application: later
    runs then draw other surrogates."""
    return os.environ.get("SURROGATE_KEY") or _passing_key()


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced: doc_id, text, n_replaced."""
    return replace_personal_data(_table(spark, folder, "documents"), surrogate_key()).select("doc_id", "text", "n_replaced")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of each document in a uniform shuffle."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of which document stand where in the training sequences."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def held_out() -> Column:
    """A quarter of the documents, which the language model never sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page."""
    return main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=3, similarity=0.9)


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it and its host pass."""
    return judge_by_host(_table(spark, folder, "documents")).select("doc_id", *MEASURES, "base_failed", "host_rate", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of the sources takes."""
    documents, pieces = mix_sources(_table(spark, folder, "documents"))
    return words_taken(documents, pieces).select("doc_id", "size", "source_size", "target", "taken")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in compressed token files, as read back from them."""
    path = work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen uncorrelated components of each vector, taken on a grid of
    1/64, where sums are exact."""
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = _table(spark, folder, "embeddings").where(is_complete("embedding")).select("vec_id", on_grid.alias("x"))
    fit = fit_whitening(vectors, "x", 16)
    n, sums, explained, error = (fit.n, fit.sums.tolist(), (fit.values / fit.trace).tolist(), fit.error) if fit else (0, [], [], 0.0)
    away = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: total + x)
    components = whiten(vectors, "x", fit).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return components.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of ``docs`` (doc_id, text): their number, the longest
    one, and checksums of all runs and of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
