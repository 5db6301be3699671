"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus
tables. All stages except the last preserve the input columns, and empty input produces empty
output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import queries
from shelfsync.llm.exact_dedup import drop_exact_duplicates
from shelfsync.llm.mixing import mix_documents
from shelfsync.llm.near_dedup import drop_near_duplicates
from shelfsync.llm.sentence_pieces import PieceCodec, encode_documents
from shelfsync.llm.text import fold_ascii
from shelfsync.llm.toxicity import drop_toxic
from shelfsync.llm.vocabularies import resolve_tokenizer_path
from shelfsync.storage.scratch import IterationCheckpoint


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Classification depends only on the text, so duplicate rows get the same result. Null and empty
    texts are kept.
    """
    return drop_toxic(docs, queries.train_toxicity_tagger(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the row with the largest id.

    Null text is treated as empty, null ids rank last, and duplicate rows are kept once.
    """
    return drop_exact_duplicates(docs, fold_ascii, queries.descending_doc_id_key())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts.

    Texts without words form one cluster, null ids rank last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of words.

    A null source is treated as its own source. Texts without words are dropped, and duplicate rows
    are counted separately.
    """
    return mix_documents(docs, queries.DEFAULT_MIX_CONFIG)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, token ``ids`` and their byte spans.

    An upsampled document appears once per occurrence in the mix. Null and empty texts have no
    tokens.
    """
    codec = PieceCodec.load(spark, resolve_tokenizer_path(queries.PIECE_MODEL))
    encoded = encode_documents(docs, codec)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "begins", "ends"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the cluster's shared directory, and is
    released once the next checkpoint is complete.
    """
    docs = queries.read(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
