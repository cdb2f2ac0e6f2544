"""Jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.clustering import HeapKMeans
from tastegraph.llm.divergence import SourceAudit
from tastegraph.llm.documents import assign_fold
from tastegraph.llm.exact_dedup import duplicate_groups
from tastegraph.llm.language_model import SuffixTreeModel
from tastegraph.llm.line_dedup import LineDedup
from tastegraph.llm.mixing import Mix, assign_round_robin_weights
from tastegraph.llm.near_dedup import SimHash
from tastegraph.llm.quality import QualityRules
from tastegraph.llm.secret_scan import BASE_RULES, SecretScanStore, format_spans
from tastegraph.llm.substring_dedup import SubstringDedup
from tastegraph.llm.tables import has_corpus_table, read_corpus_table
from tastegraph.llm.tokenization import PieceTokenizer
from tastegraph.llm.toxicity import ToxicityModel
from tastegraph.llm.web_pages import TemplateRemoval

# Training mix settings: round-robin source weights, budget as a multiple of the corpus size, and maximum epochs.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
# Model file name, relative to the directory set in the TOKENIZER_DIR environment variable.
PIECE_MODEL = "piece_bpe_32k.model"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its duplicate group, so dropped duplicates can be traced."""
    return duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return LineDedup().report(read_corpus_table(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return SimHash().groups(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return (
        plan_training_mix(read_corpus_table(spark, data_dir, "documents"))
        .report()
        .drop("budget")
    )


def secret_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Scan documents for credentials. Pass the state ``folder`` of a previous run to scan only new texts."""
    scan_results = SecretScanStore(spark, folder).scan(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition counts, content line ratio and whether it passes the quality filter."""
    return fit_quality_rules(spark, data_dir).report(
        read_corpus_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(1)
    model = SuffixTreeModel.train(docs, held_out=held_out)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with one of four label folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(4).eqNullSafe(2)
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return TemplateRemoval().extract(read_corpus_table(spark, data_dir, "pages"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source divergence within each language and each source's top 200 overrepresented terms."""
    return SourceAudit.of(read_corpus_table(spark, data_dir, "documents")).report()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, and report inertia and a hash of its centroid."""
    clustering = HeapKMeans().fit(read_corpus_table(spark, data_dir, "embeddings"))
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    # Small enough to broadcast: one row per cluster.
    clusters = F.broadcast(
        clustering.clusters().select("cluster", "cluster_inertia", "inertia", digest)
    )
    members = clustering.members.join(clusters, "cluster")
    return members.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by previously seen 20-grams, and hash the remaining words."""
    report = SubstringDedup().report(read_corpus_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256")
    )


def tokenize_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` for each row of ``docs``."""
    tokenizer = PieceTokenizer(docs.sparkSession, model_file or default_piece_model())
    round_trip = (F.xxhash64(tokenizer.decode("ids")) == F.col("checksum")).alias(
        "round_trip"
    )
    return tokenizer.encode(docs).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), round_trip
    )


def default_piece_model() -> str:
    """Return the path to the production tokenizer model."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set the environment variable TOKENIZER_DIR to the folder that holds {PIECE_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def fit_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Return the production quality rules, fitted on labelled documents if ``data_dir`` has a labels table."""
    if not has_corpus_table(spark, data_dir, "labels"):
        return QualityRules()
    return QualityRules().fit(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan the training mix for ``docs`` using production settings."""
    return Mix.plan(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )


JOBS = (
    page_texts,
    exact_dedup,
    line_dedup,
    substring_dedup,
    simhash_dedup,
    quality_rules,
    toxicity_scores,
    language_model_scores,
    secret_scan,
    source_divergence,
    embedding_clusters,
    source_mix,
    sentencepiece_ids,
)
