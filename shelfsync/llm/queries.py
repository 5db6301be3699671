"""Jobs that run the operators on a directory of corpus tables, and their default settings.

Each job returns a compact, verifiable summary of its operator's output, with counts and digests
instead of texts, ids and files. The directory contains ``documents``, ``labels``, ``pages`` and
``conversations``, each stored as ``<name>.parquet``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)

from shelfsync.llm import chat, quality, web_archives
from shelfsync.llm.exact_dedup import find_exact_duplicates
from shelfsync.llm.language_model import NgramModel, score_documents
from shelfsync.llm.mixing import MixConfig, cyclic_weights, plan_mix
from shelfsync.llm.near_dedup import find_near_duplicates
from shelfsync.llm.reply_trees import turns_to_messages
from shelfsync.llm.sentence_pieces import PieceCodec, encode_documents
from shelfsync.llm.text import fold_ascii
from shelfsync.llm.token_counts import Tokenizer, count_tokens
from shelfsync.llm.toxicity import ToxicityTagger, score_toxicity
from shelfsync.llm.vocabularies import resolve_tokenizer_path
from shelfsync.storage.paths import Location
from shelfsync.storage.scratch import materialize

DEFAULT_MIX_CONFIG = MixConfig(cyclic_weights(5, 2, 1), volume=1.5, max_repeats=2)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
# Placeholder, because the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def read(spark: SparkSession, source: Location, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        0
    )


def descending_doc_id_key() -> Column:
    """Return a stable sort key that orders documents by descending ``doc_id``."""
    return bitwise_not("doc_id")


def train_toxicity_tagger(spark: SparkSession, source: Location) -> ToxicityTagger:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read(spark, source, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return ToxicityTagger.fit(read(spark, source, "documents"), labels)


def source_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Return the words the default mix samples from each document, and its source's target."""
    return plan_mix(read(spark, source, "documents"), DEFAULT_MIX_CONFIG)


def token_counts(
    spark: SparkSession,
    source: Location,
    cache_dir: Location | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length ``limit``."""
    tokenizer = Tokenizer.load(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), drops_white_space=True
    )
    counts = count_tokens(read(spark, source, "documents"), tokenizer, cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def archive_round_trip(
    spark: SparkSession, source: Location, output_dir: Location | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each resolved payload's size and digest."""
    pages = read(spark, source, "pages")
    packages = web_archives.write_packages(pages, UNKNOWN_CAPTURE_TIME, output_dir)
    payload_stats = web_archives.read_records(web_archives.read_index(packages)).select(
        "record_id",
        "record_type",
        "refers_to",
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    resolved = web_archives.resolve_revisits(
        materialize(payload_stats, "records"),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def near_duplicate_classes(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read(spark, source, "documents"))


def quality_verdicts(
    spark: SparkSession, source: Location, ledger_dir: Location | None = None
) -> DataFrame:
    """Return each document's quality metrics and its results under the base and prose policies."""
    ledger = quality.build_ledger(read(spark, source, "documents"), ledger_dir)
    return quality.apply_policy(ledger, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
        "rejected_by",
        "policy_version",
    )


def toxicity_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out."""
    scored = score_toxicity(
        read(spark, source, "documents"), train_toxicity_tagger(spark, source)
    )
    return scored.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("spans").alias("n_spans"),
        to_json("spans").alias("spans"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format flat conversations, parse them back, and return digests of the turns and loss mask."""
    return chat.parse_and_digest(
        chat.format_conversations(turns_to_messages(turns))
    ).drop("branch")


def exact_duplicate_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group documents by text, ignoring ASCII case; the highest ``doc_id`` is canonical."""
    groups = find_exact_duplicates(
        read(spark, source, "documents"), fold_ascii, descending_doc_id_key()
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def piece_round_trip(spark: SparkSession, source: Location) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    codec = PieceCodec.load(spark, resolve_tokenizer_path(PIECE_MODEL))
    return encode_documents(
        read(spark, source, "documents"), codec, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1))).cast("long").alias("covered_bytes"),
    )


def language_model_scores(
    spark: SparkSession, source: Location, model_dir: Location | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on the training folds."""
    docs = read(spark, source, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = NgramModel.train(docs.filter(~held_out), order=3, model_dir=model_dir)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
