"""Structured Streaming versions of the ingest, profile and serving jobs.

Ingest streams (cleaned raw rows, submitted ratings, new-user seeds, routed
requests) write through Spark's file sink: its commit log under the
checkpoint makes every micro-batch land exactly once, also after a stop or a
lost executor, and a reader of the sink folder sees committed batches only.
The sink folder is one location of the rating log (see ``RatingLog``).

Running totals (per-recipe counts, the profile's per-key statistics) are
stateful streaming aggregations in update mode. Each micro-batch appends the
keys it changed, tagged with the batch id, to a changelog table; the current
value of a key is its row from the latest batch. A replayed batch writes the
same rows again, which the latest-row rule makes harmless.

Redelivered submissions are dropped by ``dropDuplicates`` on
``submission_id``, whose keys live in the state store across restarts.
Nothing is dropped for lateness. Passing ``dedupe_horizon`` (for example
``"7 days"``) bounds that state with a watermark on ``submitted_at``; only
then would a copy arriving later than the horizon count twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from forkcast.operators.cleaning import clean_ratings
from forkcast.operators.fold_in import add_sums, rating_sums, solve_factors
from forkcast.operators.onboarding import route_requests, seed_log_rows
from forkcast.operators.stats import key_stats
from forkcast.plans.recommend import ServingSettings, fit_batch_model, serve_with
from forkcast.sources.rating_log import RatingLog, conform_to_log


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob), in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def single_file_source(path: str) -> str:
    """A glob matching exactly one Parquet file, usable as a file-stream source."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def to_file_sink(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per micro-batch."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, once).start(sink)


def distinct_submission_stream(submitted: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """The feed with redelivered copies of a submission dropped."""
    if dedupe_horizon:
        return submitted.withWatermark("submitted_at", dedupe_horizon).dropDuplicatesWithinWatermark(
            ["submission_id"]
        )
    return submitted.dropDuplicates(["submission_id"])


def clean_raw_stream(raw: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean raw export rows as they arrive and append them to a log folder."""
    return to_file_sink(clean_ratings(raw), sink, checkpoint, once)


def submitted_to_log_stream(
    submitted: DataFrame, sink: str, checkpoint: str, dedupe_horizon: str | None = None, once: bool = True
) -> StreamingQuery:
    """Append one log row per distinct submission id to a log folder."""
    rows = conform_to_log(distinct_submission_stream(submitted, dedupe_horizon))
    return to_file_sink(rows, sink, checkpoint, once)


def seeds_to_log_stream(
    requests: DataFrame, starter: DataFrame, sink: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append the seed ratings of each arriving new-user request to a log folder."""
    return to_file_sink(seed_log_rows(requests, starter), sink, checkpoint, once)


def routing_stream(requests: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Route arriving requests (type, depth, parsed cuisines) into a sink table."""
    return to_file_sink(route_requests(requests, with_cuisines=True), sink, checkpoint, once)


def to_changelog(updates: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write an update-mode aggregation as a changelog: changed keys per batch, tagged with the batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, once).start()


def latest_per_key(changelog: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """The current value of every key: its row from the latest batch (with ``batch_id`` if kept)."""
    values = [c for c in changelog.columns if c not in keys and (keep_batch or c != "batch_id")]
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def current_values(spark: SparkSession, changelogs: list[str], keys: list[str]) -> DataFrame:
    """Current value of every key across a snapshot and the changelogs written after it."""
    frames = [spark.read.parquet(p) for p in changelogs]
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return latest_per_key(merged, keys)


def compact_changelog(spark: SparkSession, changelog: str, keys: list[str], snapshot: str) -> None:
    """Write the current value of every key, with the batch it came from, as a new snapshot.

    A changelog grows by the changed keys of every micro-batch. A long-running
    job compacts it now and then and restarts the stream writing into a new
    changelog folder; readers then use ``current_values([snapshot, new])``,
    whose cost is the number of keys plus the newer batches. Nothing is
    deleted: the old changelog can be retired once no reader needs it.
    """
    latest = latest_per_key(spark.read.parquet(changelog), keys, keep_batch=True)
    latest.write.mode("errorifexists").parquet(snapshot)


def recipe_submission_totals(submitted: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Running per-recipe totals of distinct submissions (streaming aggregation)."""
    return (
        distinct_submission_stream(submitted, dedupe_horizon)
        .groupBy("recipe_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count("rating").alias("rated"),
            F.sum(F.col("rating").cast("double")).alias("rating_sum"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
    )


def submission_key_stats(submitted: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Running per-recipe and per-user statistics of distinct submissions, as in ``key_stats``."""
    return key_stats(conform_to_log(distinct_submission_stream(submitted, dedupe_horizon)))


def ratings_after_requests(
    requests: DataFrame, submitted: DataFrame, within: str = "7 days", lateness: str | None = None
) -> DataFrame:
    """Each request with the ratings that its user submits ``within`` that time after it, both ends included.

    Two streams are joined, and either may be ahead. Without ``lateness``
    rows match however late they arrive, so all are kept in the state store.
    With it (for example ``"10 days"``) rows are forgotten once their match
    would be later than that.
    """
    rated = distinct_submission_stream(submitted, lateness)
    if lateness:
        requests = requests.withWatermark("requested_at", lateness)
    asked = requests.select("request_id", "user_id", "requested_at").alias("asked")
    rated = rated.select("submission_id", "user_id", "recipe_id", "rating", "submitted_at").alias("rated")
    after = F.expr(f"submitted_at >= requested_at AND submitted_at <= requested_at + INTERVAL {within}")
    return asked.join(rated, (F.col("asked.user_id") == F.col("rated.user_id")) & after).select(
        "request_id", "submission_id", "asked.user_id", "recipe_id", "rating", "requested_at", "submitted_at"
    )


def user_factor_stream(
    submitted: DataFrame,
    log: DataFrame,
    recipe_factors: DataFrame,
    rank: int,
    work: str,
    dedupe_horizon: str | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep the factors of all users current in ``work/factors`` while ratings stream in; nothing is trained.

    A user's factors follow from sums over their ratings (see ``fold_in``).
    Those of the log are made once, at the first start; the stream keeps
    those of the submissions as state. Each micro-batch solves for the users it
    touched, into a folder named by its id, so that a replayed batch rewrites
    its own rows. ``current_user_factors`` reads the latest ones.
    """
    spark, base = submitted.sparkSession, f"{work}/log-sums"
    log_sums = rating_sums(log, recipe_factors, rank, "user_id")
    log_sums.write.mode("ignore").parquet(base)
    known = spark.read.schema(log_sums.schema).parquet(base)

    def write(sums: DataFrame, batch_id: int) -> None:
        solved = solve_factors(sums, rank, "user_id").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        solved.write.mode("overwrite").parquet(f"{work}/factors/batch-{batch_id + 1:09d}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = known.join(batch.select("user_id"), "user_id", "left_semi")
        write(add_sums(batch.unionByName(touched), rank, "user_id"), batch_id)
        batch.unpersist()

    write(known, -1)
    sums = rating_sums(distinct_submission_stream(submitted, dedupe_horizon), recipe_factors, rank, "user_id")
    writer = sums.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, f"{work}/checkpoint", once).start()


def current_user_factors(spark: SparkSession, work: str) -> DataFrame:
    """``user_id`` and ``features`` of every user, as of the latest micro-batch that touched them."""
    changes = spark.read.schema("user_id int, features array<float>, batch_id long").parquet(f"{work}/factors/batch-*")
    return latest_per_key(changes, ["user_id"])


def run(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to drain their input."""
    for q in queries:
        q.awaitTermination()


def serve_stream(
    requests: DataFrame,
    serve_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Call ``serve_batch`` on each micro-batch of arriving requests."""
    writer = requests.writeStream.foreachBatch(serve_batch)
    return _start(writer, checkpoint, once).start()


def recommendation_stream(
    requests: DataFrame,
    log: RatingLog,
    starter: DataFrame,
    catalog: DataFrame,
    work: str,
    settings: ServingSettings | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Serve arriving requests batch by batch, retraining on the log as it grows.

    Every micro-batch appends its new users' seeds under ``work/seeds`` and
    writes its recommendations under ``work/recommendations``, both in
    folders named by the batch id, so a replayed batch rewrites its own
    output instead of adding to it. Each batch refits the model on the log as
    it then stands, so that its own new users have factors.
    """
    settings = settings or ServingSettings()
    spark = requests.sparkSession

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        seed_log_rows(batch, starter).write.mode("overwrite").parquet(f"{work}/seeds/batch-{batch_id:06d}")
        model, _ = fit_batch_model(log.with_part(f"{work}/seeds/batch-*").read(spark), settings)
        recs = serve_with(model, route_requests(batch), catalog, settings, carry=("user_type",))
        out = recs.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").parquet(f"{work}/recommendations/batch-{batch_id:06d}")
        batch.unpersist()

    return serve_stream(requests, serve_batch, f"{work}/checkpoint-requests", once)
