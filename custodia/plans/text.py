"""Free-text jobs: find personal data in transcripts and payloads, redact, score and embed.

Every job works row by row on the text (no shuffle) until its final
per-category counts; those are grouped aggregates with partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia import storage
from custodia.functions import pii
from custodia.operators import policies as pol
from custodia.plans import scenario as sc
from custodia.plans.entitlements import Entitlements
from custodia.plans.landing import default_target
from custodia.sources.tables import read_table

# Categories the selective redaction hides.
SELECTED_CATEGORIES = ("NATIONAL_ID", "PAYMENT_CARD")

# Sentiment lexicon: lower-case word -> weight in [-1, 1].
SENTIMENT_LEXICON = {
    "merci": 0.6, "patience": 0.3, "satisfait": 0.8, "confirme": 0.2,
    "mécontent": -0.8, "problème": -0.5, "abîmée": -0.6, "débitée": -0.4,
    "clôture": -0.3, "incident": -0.4, "slow": -0.5, "refund": -0.3,
}


def _transcripts(spark, folder) -> DataFrame:
    return read_table(spark, folder, "transcripts")


def _with_spans(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn("spans", pii.pii_spans(F.col(text)))


def detect_pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    t = _with_spans(_transcripts(spark, folder).select("ticket_id", "transcription"), "transcription")
    return t.select("ticket_id", F.inline("spans")).select("ticket_id", "start", "end", "category", "text")


def redact_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _transcripts(spark, folder)
    return t.select("ticket_id", pii.redact(F.col("transcription")).alias("redacted"))


def redact_selected_categories(spark: SparkSession, folder: str, categories=SELECTED_CATEGORIES) -> DataFrame:
    t = _transcripts(spark, folder)
    return t.select("ticket_id", pii.redact(F.col("transcription"), categories).alias("redacted"))


def span_summary(found: DataFrame, id_column: str, count_name: str) -> DataFrame:
    """Per category: spans and distinct ids with one, most frequent first.

    ``found`` has one row per span with ``category``.
    """
    out = found.groupBy("category").agg(F.count(F.lit(1)).alias("occurrences"),
                                        F.count_distinct(id_column).alias(count_name))
    return out.orderBy(F.col("occurrences").desc(), "category")


def pii_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _transcripts(spark, folder).select("ticket_id", F.explode(pii.categories(F.col("transcription")))
                                           .alias("category"))
    return span_summary(t, "ticket_id", "tickets")


def payload_pii_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in the raw payload text of the access log, JSON or not."""
    logs = read_table(spark, folder, "access_logs").select("log_id", "payload")
    found = logs.select("log_id", F.explode(pii.categories(F.col("payload"))).alias("category"))
    return span_summary(found, "log_id", "logs")


def lexicon_sentiment(text: F.Column, lexicon=None) -> tuple[F.Column, F.Column]:
    """(mean weight of lexicon words, number of lexicon words) of ``text``.

    Words are maximal runs of letters, lower-cased. One regular expression
    picks the lexicon words that stand as whole runs, so only those few words
    are looked up. The mean is 0 without lexicon words and null for null text.
    """
    lexicon = SENTIMENT_LEXICON if lexicon is None else lexicon
    weights = F.create_map(*[F.lit(x) for kv in lexicon.items() for x in kv])
    words = "|".join(sorted(lexicon, key=len, reverse=True))
    found = F.regexp_extract_all(F.lower(text), F.lit(r"(?<!\p{L})(" + words + r")(?!\p{L})"), 1)
    hits = F.size(found).cast("bigint")
    total = F.aggregate(F.transform(found, lambda w: weights[w]), F.lit(0.0).cast("double"), lambda a, v: a + v)
    mean = F.when(text.isNull(), F.lit(None).cast("double")).when(hits == 0, F.lit(0.0)).otherwise(total / hits)
    return mean, F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(hits)


def redacted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    t = _transcripts(spark, folder)
    clean = pii.strip_labels(pii.redact(F.col("transcription")))
    mean, hits = lexicon_sentiment(clean)
    out = t.select("ticket_id", mean.alias("sentiment"), hits.alias("hits"))
    return out.orderBy(F.col("sentiment").asc_nulls_last(), "ticket_id")


def redacted_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket with its redacted text and the number of spans replaced; no raw text."""
    t = _transcripts(spark, folder).withColumn("tokens", pii.tokens(F.col("transcription")))
    return t.select("ticket_id", "agent", "created_at",
                    pii.redact_tokens(F.col("transcription"), F.col("tokens")).alias("redacted"),
                    pii.count_spans(F.col("tokens")).alias("spans"))


def transcript_redaction_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the redacted transcript table, replacing any earlier copy, and return it as stored."""
    path = target or default_target(spark, folder, "transcripts_redacted")
    return storage.write_table(redacted_transcripts(spark, folder), path, mode="overwrite")


def transcripts_masked_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Transcripts per role: the redaction is computed once per ticket, before the roles are fanned out."""
    ent = Entitlements(spark, folder)
    t = _transcripts(spark, folder).select("ticket_id", "transcription",
                                           pii.redact(F.col("transcription")).alias("__redacted"))
    mask = pol.mask_free_text(lambda c: F.col("__redacted"), clear_roles=(pol.ADMIN, pol.ENGINEER),
                              redacted_first=(pol.ANALYST,))
    return pol.governed_read(t, ent.contexts(sc.READ_ROLES), ["ticket_id", "transcription"],
                             {"transcription": mask})


def embed_text(spark: SparkSession, folder: str, width: int = 1024) -> DataFrame:
    """A unit-length hashed bag-of-words vector of each redacted transcript.

    Words (runs of letters, lower-cased, labels removed) are hashed into
    ``width`` buckets with Spark ML's ``HashingTF`` and scaled to unit L2
    norm with ``Normalizer``; both are per-row and run inside the executors.
    Texts without words get a null vector.
    """
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array

    t = _transcripts(spark, folder)
    words = F.regexp_extract_all(F.lower(pii.strip_labels(pii.redact(F.col("transcription")))), F.lit(r"\p{L}+"), 0)
    df = t.select("ticket_id", F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=width).transform(df)
    unit = Normalizer(inputCol="tf", outputCol="unit", p=2.0).transform(tf)
    vec = vector_to_array("unit", "float32")
    return unit.select("ticket_id", F.when(F.size("words") > 0, vec).alias("embedding"))


def subject_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that holds an e-mail address or phone number of a client contact.

    Identifiers and found values are brought to one spelling and counted per
    record before they meet, so a value repeated in a long text joins once.
    """
    contacts = read_table(spark, folder, "personnes")
    own = F.array(*(F.struct(F.lit(category).alias("category"), F.col(c).alias("value")) for category, c in (
        (pii.EMAIL, "email"), ("PHONE_NUMBER", "telephone_portable"), ("PHONE_NUMBER", "telephone_fixe"))))
    subjects = contacts.select("contact_id", F.inline(own)).select(
        "contact_id", "category", pii.identifier_key(F.col("category"), F.col("value")).alias("key")).where("key IS NOT NULL").distinct()

    def spans(table: str, record: str, column: str, found: F.Column) -> DataFrame:
        rows = read_table(spark, folder, table).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                                       F.col(record).alias("record_id"), F.inline(found))
        return rows.select("table_name", "column_name", "record_id", "category", pii.identifier_key(F.col("category"), F.col("text")).alias("key"))

    searched = [spans(table, record, column, pii.found(F.col(column), (pii.EMAIL, "PHONE_NUMBER"))) for table, record, column in (
        ("transcripts", "ticket_id", "transcription"), ("call_turns", "turn_id", "text"), ("access_logs", "log_id", "payload"))]
    searched.append(spans("access_logs", "log_id", "user_email", F.array(F.struct(F.lit(pii.EMAIL).alias("category"), F.col("user_email").alias("text")))))
    record = ["table_name", "column_name", "record_id", "category"]
    values = reduce(DataFrame.unionByName, searched).where("key IS NOT NULL").groupBy(*record, "key").agg(F.count(F.lit(1)).alias("n"))
    return values.join(subjects, ["category", "key"]).groupBy("contact_id", *record).agg(F.sum("n").alias("matches"))


def spans_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Personal-data spans per support agent and month, and how many of the agent's repeat what the caller had said.

    A span repeats the caller when the first turn in which the caller said the
    value comes before it, so turns are never compared pair by pair.
    """
    spans = F.transform(pii.found(F.col("text")), lambda s: F.struct(s["category"].alias("category"), pii.without_blanks(s["text"]).alias("value")))
    turns = storage.cut_lineage(read_table(spark, folder, "call_turns").select(
        "agent", F.trunc("spoken_at", "month").alias("month"), "call_id", "turn_number", "speaker", spans.alias("spans")), "spans_by_agent")
    said = lambda speaker: turns.where(F.col("speaker") == speaker)
    first = said("CLIENT").select("call_id", "turn_number", F.inline("spans")).groupBy("call_id", "category", "value").agg(F.min("turn_number").alias("first"))
    repeated = said("AGENT").select("agent", "month", "call_id", "turn_number", F.inline("spans")).join(
        first, ["call_id", "category", "value"]).where("first < turn_number")
    count = lambda speaker: F.when(F.col("speaker") == speaker, F.size("spans")).otherwise(0)
    rows = turns.select("agent", "month", "call_id", count("CLIENT").alias("caller"), count("AGENT").alias("own"), F.lit(0).alias("again")).unionByName(
        repeated.select("agent", "month", "call_id", F.lit(0).alias("caller"), F.lit(0).alias("own"), F.lit(1).alias("again")))
    return rows.groupBy("agent", "month").agg(
        F.count_distinct("call_id").alias("calls"), F.sum("caller").alias("caller_spans"), F.sum("own").alias("agent_spans"),
        F.sum("again").alias("repeated_spans"))
