"""Per-account signals kept current while source rows arrive.

Both streams use Structured Streaming's own state to pass every fact on once: that an account has a
gift of a kind, or that a contact gave a positive answer. ``foreachBatch`` appends these facts to
Parquet tables, so what is stored grows with the facts and not with the number of batches, and
repeated source rows add nothing. Points are applied on reading: new weights hold for old facts.

The checkpoint records which files were read, so a restart after a stop resumes where it left off.
A micro-batch replayed after a crash appends the same facts again, which changes no result, since
reading takes a ``max`` or ``min`` over them.

Each batch of survey answers is written first and then looked up in the contacts, so Spark knows its
size and need not shuffle the contacts table for a small batch.

A stream never reads a file twice. A file that was replaced under its old name therefore stops the
run with ``ReplacedFileError``; new rows must arrive as new files.

There is no event-time watermark: a late row can still change its account's signal (a survey
answer that arrives months later may carry the lowest submission id), so no state may expire. On a
cluster, use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) so state
lives on local disk, not the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore import schemas
from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.text import contains_flag
from donorscore.operators import segments, signals
from donorscore.sources.tables import conform

# An account with very many gifts is remembered under this many keys, so no single task gets all of them.
SPREAD = 16

_GIFT_FACTS = "account_id string, signal string, batch_id long"
_ANSWER_FACTS = "contact_id string, submission_id string, strong boolean"
_ACCOUNT_ANSWERS = "account_id string, submission_id string, strong boolean, batch_id long"
_FILES = "path string, modificationTime timestamp, length long"


class ReplacedFileError(ValueError):
    """A file that the stream has read was replaced by another one of the same name."""


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path`` (file or folder).

    The file stream source pins ``basePath`` to a plain path, which must be a folder; a glob lets
    one Parquet file be streamed as well as a landing folder of many.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, source_name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source's files in arrival order with the declared schema.

    Files already present are checked against the declared schema up front; an empty landing
    folder is fine, since the stream reads with the declared schema.
    """
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    if existing is not None:
        conform(existing, source_name)
    reader = spark.readStream.schema(schemas.SOURCES[source_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def _read_state(spark: SparkSession, path: str, schema: str, nested: bool = False) -> DataFrame:
    """What the batches have written to ``path``; no rows before the first one."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _arrived_files(spark: SparkSession, source: str) -> DataFrame:
    """The files at ``source``; none while nothing has arrived yet."""
    try:
        # Without its content column, this format lists files and reads none.
        return spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FILES)


def run_to_end(
    updates: DataFrame, source: str, state_dir: str, write: Callable[[DataFrame, int], None]
) -> None:
    """Process everything that has arrived at ``source``, then stop; progress is kept under ``state_dir``.

    The list of arrived files is compared once with that of the files already read, which shows replaced and new
    ones. Without new files, no stream is started.
    """
    spark = updates.sparkSession
    listed = F.struct("modificationTime", "length")
    before = _read_state(spark, f"{state_dir}/files", _FILES).select("path", listed.alias("before"))
    arrived = _arrived_files(spark, source).join(before, "path", "left")
    changes = arrived.agg(
        F.min(F.when(listed != F.col("before"), F.col("path"))).alias("replaced"), F.count_if(F.col("before").isNull()).alias("new")
    ).first()
    if changes.replaced:
        raise ReplacedFileError(f"{changes.replaced} was replaced after the stream had read it")
    if not changes.new:
        return
    (
        updates.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    # Written last, so a run that was stopped in between finds its files new again and resumes the stream.
    arrived.where("before IS NULL").drop("before").write.mode("append").parquet(f"{state_dir}/files")


# Gift signals ---------------------------------------------------------------------------------


def gift_signal_updates(opportunities: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming ``(account_id, signal)``: each gift signal that an account has earned, when it is new."""
    part = F.pmod(F.xxhash64("opportunity_id"), F.lit(SPREAD)).alias("part")
    rows = signals.gift_signal_rows(opportunities, cfg, signals.GIFT_SIGNALS, carry=[part])
    earned = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in signals.GIFT_SIGNALS]))
    return rows.select("account_id", "part", F.explode(earned).alias("signal")).dropDuplicates().drop("part")


def current_gift_signals(spark: SparkSession, state_dir: str, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """The gift signals as of the last processed batch: ``(account_id, 3 points)``, 0 when absent."""
    facts = _read_state(spark, f"{state_dir}/updates", _GIFT_FACTS)
    earned = [F.max(F.col("signal") == c) for c in signals.GIFT_SIGNALS]
    points = [F.when(e, F.lit(getattr(cfg, c))).otherwise(0).cast("int").alias(c) for c, e in zip(signals.GIFT_SIGNALS, earned, strict=True)]
    return facts.groupBy("account_id").agg(*points)


def run_gift_signals_stream(
    spark: SparkSession, opportunities_path: str, state_dir: str, cfg: ScoreConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the gift signals up to date with every opportunity file that has arrived."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{state_dir}/updates")

    stream = read_stream(spark, opportunities_path, "opportunities", max_files_per_trigger)
    run_to_end(gift_signal_updates(stream, cfg), opportunities_path, state_dir, write)
    return current_gift_signals(spark, state_dir, cfg)


# Survey points --------------------------------------------------------------------------------


def positive_answer_updates(form_submissions: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming ``(contact_id, submission_id, strong)``: each positive answer, when it is new."""
    strong = contains_flag(F.col("answer"), cfg.survey_strong_text, ignore_case=False)
    positive = form_submissions.where(segments.is_positive_response(cfg))
    return positive.select("contact_id", "submission_id", strong.alias("strong")).dropDuplicates()


def _with_accounts(answers: DataFrame, contacts: DataFrame) -> DataFrame:
    people = contacts.where(F.col("account_id").isNotNull()).select("contact_id", "account_id")
    return answers.join(people, "contact_id").select("account_id", "submission_id", "strong")


def _first_answer_points(answers: DataFrame, cfg: ScoreConfig) -> DataFrame:
    first = answers.groupBy("account_id").agg(F.min(F.struct("submission_id", "strong")).alias("first"))
    points = F.when(F.col("first.strong"), F.lit(cfg.survey_strong_points)).otherwise(F.lit(cfg.survey_other_points))
    return first.select("account_id", points.cast("int").alias("points"))


def arrived_survey_points(spark: SparkSession, state_dir: str, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(account_id, points)`` from the account rows that the batches wrote, without the contacts table.

    An answer counts for the account its contact had when the answer arrived.
    """
    return _first_answer_points(_read_state(spark, f"{state_dir}/updates", _ACCOUNT_ANSWERS), cfg)


def current_survey_points(
    spark: SparkSession, state_dir: str, contacts: DataFrame, cfg: ScoreConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``(account_id, points)`` as of the last processed batch and by the accounts that ``contacts`` names now."""
    answers = _read_state(spark, f"{state_dir}/answers", _ANSWER_FACTS, nested=True)
    return _first_answer_points(_with_accounts(answers, contacts), cfg)


def run_survey_points_stream(
    spark: SparkSession, submissions_path: str, contacts: DataFrame, state_dir: str, cfg: ScoreConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the survey points up to date with every form-submission file that has arrived."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_dir}/answers/{batch_id}"
        batch.write.mode("append").parquet(path)
        found = _with_accounts(spark.read.schema(_ANSWER_FACTS).parquet(path), contacts)
        found.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{state_dir}/updates")

    stream = read_stream(spark, submissions_path, "form_submissions", max_files_per_trigger)
    run_to_end(positive_answer_updates(stream, cfg), submissions_path, state_dir, write)
    return current_survey_points(spark, state_dir, contacts, cfg)
