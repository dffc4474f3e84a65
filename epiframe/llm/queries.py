"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from epiframe.llm.decontamination import find_contamination, flag_contaminated
from epiframe.llm.licenses import scan_licenses
from epiframe.llm.line_dedup import deduplicate_lines
from epiframe.llm.near_duplicates import cluster_near_duplicates
from epiframe.llm.nearest_neighbours import build_index, search_index
from epiframe.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from epiframe.llm.quality import fit_quality_rules, score_quality
from epiframe.llm.token_counts import count_tokens
from epiframe.llm.tokenization import read_tokenizer
from epiframe.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from epiframe.llm.url_filter import apply_url_rules
from epiframe.sources.filesystem import join
from epiframe.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(join(data_dir, f"{table_name}.parquet"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    return pack_pieces(
        _split_documents(documents).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of token ids, using the same layout as ``build_packing_plan``."""
    return assemble_sequences(pack_pieces(_split_documents(documents), SEQUENCE_TOKENS))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all matched licence passages."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "dice", "license_matches")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as written or with other values, and which."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        documents,
        find_contamination(documents, read_table(spark, data_dir, "benchmark")),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_toxicity_holdout())
        .select("doc_id", "toxic")
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. One of four folds is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents, train_toxicity_model(spark, data_dir), TOXICITY_THRESHOLD
    )
    return scored_df.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "passages",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, token count and truncation point for a 1,024-token limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_tokenizer("byte_bpe_50k.json"),
        limit=1024,
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "chars_within_limit"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` and return each page's allow/block verdict and matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. One of three folds is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = _fold_id(3) == 1
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", "quality")
    )
    scored_df = score_quality(documents, fit_quality_rules(documents, labels))
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        materialize(build_index(embeddings)),
        embeddings.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def _split_documents(documents: DataFrame) -> DataFrame:
    return tokenize_and_split(
        documents, read_tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(4) == 2
