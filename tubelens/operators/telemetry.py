"""Run telemetry: call log, run counters and status, error digests, call
health, stored run history and storage layer volumes.

Counters follow the collector's own bookkeeping: a failed call counts as
an API error and also fails the collection it belongs to, so it appears in
both the API and the pipeline error counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions import global_position, parse_instant, round_ratio_half_even
from tubelens.operators.collection import channel_lookups, collection_failures
from tubelens.operators.serving import RUN_STATUS_LABELS

CALL_LOG_COLUMNS = ["run_id", "client_name", "endpoint", "resource", "page", "called_at",
                    "finished_at", "status", "duration_ms", "http_status", "error_type",
                    "error_message"]

MAX_CALL_MESSAGE = 2000
MAX_DIGEST_PART = 1900
MAX_DIGEST = 4000
DIGEST_SEPARATOR = " | "
FATAL_MESSAGE = "fatal: no channel could be collected"
RECENT_RUNS = 20
QUOTA_ZONE = "America/Los_Angeles"
QUOTA_ERROR = "quotaExceeded"

RUN_HISTORY_COLUMNS = [
    "run_id", "started_at", "finished_at", "ingested_at", "status", "duration_seconds",
    "requested_channels", "successful_channels", "failed_channels", "api_calls", "api_errors",
    "total_errors", "gold_rows", "error_message", "data_latest_at",
]

PIPELINE_RUN_COLUMNS = [
    "run_id", "started_at", "finished_at", "ingested_at", "status", "duration_seconds",
    "requested_channels", "successful_channels", "failed_channels", "successful_video_channels",
    "failed_video_channels", "api_calls", "api_errors", "pipeline_errors", "total_errors",
    "error_message", "data_latest_at", "fact_channel_rows", "fact_video_rows", "gold_rows",
]


def _millis(start: F.Column, end: F.Column) -> F.Column:
    """Milliseconds between two instants, to 2 decimals, halves to even."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    magnitude = round_ratio_half_even(F.abs(micros), F.lit(1000), 2)
    return F.when(micros < 0, -magnitude).otherwise(magnitude)


def api_call_log(envelopes: DataFrame) -> DataFrame:
    """One row per distinct call envelope, re-collected calls included.

    Identity includes the response text, compared through its SHA-256 so
    the shuffle that drops redeliveries does not move the bodies.
    """
    ident = envelopes.select(*[c for c in envelopes.columns if c != "body"],
                             F.sha2("body", 256).alias("__body_hash")).distinct()
    called, finished = parse_instant("called_at"), parse_instant("finished_at")
    return ident.select(
        "run_id", "client_name", "endpoint", "resource", "page",
        called.alias("called_at"), finished.alias("finished_at"),
        F.when(F.col("http_status") == 200, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        _millis(called, finished).alias("duration_ms"),
        "http_status", "error_type",
        F.substring("error_message", 1, MAX_CALL_MESSAGE).alias("error_message"))


def _failed_call() -> F.Column:
    return F.coalesce(F.col("http_status") != 200, F.lit(True))


def run_counters(outcomes: DataFrame) -> DataFrame:
    """Per-run counts of requested, collected and failed channels and calls."""
    calls = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("api_calls"),
        F.count_if(_failed_call()).alias("api_errors"))
    lookups = channel_lookups(outcomes).groupBy("run_id", "client_name", "resource").agg(
        F.max(F.col("channel").isNotNull()).alias("__found"))
    channels = lookups.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested_channels"),
        F.count_if("__found").alias("successful_channels"))
    video_failed = collection_failures(outcomes).where(F.col("stage") == "videos") \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("failed_video_channels"))
    zero = F.lit(0).cast("bigint")
    joined = calls.join(channels, "run_id", "left").join(video_failed, "run_id", "left")
    requested = F.coalesce("requested_channels", zero)
    successful = F.coalesce("successful_channels", zero)
    failed = requested - successful
    failed_video = F.coalesce("failed_video_channels", zero)
    pipeline = failed + failed_video
    return joined.select(
        "run_id", requested.alias("requested_channels"), successful.alias("successful_channels"),
        failed.alias("failed_channels"), (successful - failed_video).alias("successful_video_channels"),
        failed_video.alias("failed_video_channels"), "api_calls", "api_errors",
        pipeline.alias("pipeline_errors"),
        (F.col("api_errors") + pipeline + F.when(successful == 0, 1).otherwise(0))
        .cast("bigint").alias("total_errors"))


def status_of(successful: str = "successful_channels") -> F.Column:
    """'error' when nothing was collected, 'success' when nothing failed, else 'partial'."""
    clean = ((F.col("failed_channels") == 0) & (F.col("failed_video_channels") == 0)
             & (F.col("api_errors") == 0) & (F.col("pipeline_errors") == 0))
    return (F.when(F.col(successful) == 0, F.lit("error"))
            .when(clean, F.lit("success")).otherwise(F.lit("partial")))


def run_status(counters: DataFrame) -> DataFrame:
    return counters.select("run_id", status_of().alias("status"),
                           (F.col("successful_channels") == 0).alias("fatal"))


def run_error_digest(outcomes: DataFrame, counters: DataFrame) -> DataFrame:
    """A run's error messages joined into one bounded text, fatal message last.

    Only the messages that can fit in the bounded text are kept per run
    (each adds at least the separator and its own colon and space), chosen
    with a per-run top-k small enough for Spark to limit before the shuffle; so a run with very many failures never
    gathers all of them in one task.
    """
    api = outcomes.where(_failed_call()).select(
        "run_id", F.col("called_at").alias("__at"), F.lit("api").alias("__stage"), "resource",
        F.concat(F.col("resource"), F.lit(": "),
                 F.substring(F.coalesce("error_message", F.lit("")), 1, MAX_DIGEST_PART))
        .alias("__text"))
    pipeline = collection_failures(outcomes).select(
        "run_id", F.col("failed_at").alias("__at"), F.col("stage").alias("__stage"),
        F.col("channel_handle").alias("resource"),
        F.concat(F.col("stage"), F.lit(" "), F.col("channel_handle"), F.lit(": "),
                 F.substring(F.col("message"), 1, MAX_DIGEST_PART)).alias("__text"))
    messages = api.unionByName(pipeline)
    keep = MAX_DIGEST // len(DIGEST_SEPARATOR + ": ") + 1
    w = Window.partitionBy("run_id").orderBy(F.col("__at").asc_nulls_first(), "__stage",
                                             "resource", "__text")
    firsts = messages.where(F.col("__text").isNotNull()).withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= keep)
    joined = firsts.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("__n", "__text"))).alias("__parts"))
    counts = messages.groupBy("run_id").agg(
        F.count_if(F.col("__stage") == "api").alias("api_messages"),
        F.count_if(F.col("__stage") != "api").alias("pipeline_messages"))
    fatal = F.col("successful_channels") == 0
    texts = F.coalesce(F.col("__parts.__text"), F.array().cast("array<string>"))
    texts = F.when(fatal, F.concat(texts, F.array(F.lit(FATAL_MESSAGE)))).otherwise(texts)
    digest = F.substring(F.array_join(texts, DIGEST_SEPARATOR), 1, MAX_DIGEST)
    zero = F.lit(0).cast("bigint")
    return counters.select("run_id", "successful_channels") \
        .join(counts, "run_id", "left").join(joined, "run_id", "left") \
        .select("run_id", F.coalesce("api_messages", zero).alias("api_messages"),
                F.coalesce("pipeline_messages", zero).alias("pipeline_messages"),
                fatal.alias("fatal"),
                F.when(F.size(texts) > 0, digest).alias("error_message"))


def endpoint_error_rates(call_log: DataFrame) -> DataFrame:
    """Calls, failures and failure rate per run and endpoint, split by HTTP outcome."""
    code = F.col("http_status")
    agg = call_log.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(code == 403).alias("quota_errors"),
        F.count_if(code.between(500, 599)).alias("server_errors"),
        F.count_if(code.isNull()).alias("network_errors"),
        F.count_if(code == 404).alias("not_found"))
    return agg.select("run_id", "endpoint", "calls", "errors",
                      (F.col("errors") / F.col("calls")).cast("double").alias("error_rate"),
                      "quota_errors", "server_errors", "network_errors", "not_found")


def call_latency_percentiles(call_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per run and endpoint from mergeable sketches."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    agg = call_log.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"), q.alias("__q"), F.max("duration_ms").alias("max_ms"))
    return agg.select("run_id", "endpoint", "calls", F.col("__q")[0].alias("p50_ms"),
                      F.col("__q")[1].alias("p95_ms"), F.col("__q")[2].alias("p99_ms"), "max_ms")


def quota_usage(call_log: DataFrame) -> DataFrame:
    """Each client's share of a day's calls, and the calls it made after the quota ran out.

    Days are those of the API's quota, which starts anew at midnight in
    California.
    """
    day = F.to_date(F.from_utc_timestamp("called_at", QUOTA_ZONE))
    refused = (F.col("status") == "error") & F.coalesce(F.contains("error_message", F.lit(QUOTA_ERROR)), F.lit(False))
    calls = call_log.where(F.col("called_at").isNotNull()).select(
        day.alias("day"), "client_name", "called_at", refused.alias("__refused"))
    days = calls.groupBy("day").agg(
        F.count(F.lit(1)).alias("__all"),
        F.min(F.when(F.col("__refused"), F.col("called_at"))).alias("first_quota_error_at"))
    # One row a day: as many as the history has days.
    return calls.join(F.broadcast(days), "day").groupBy("day", "client_name", "__all", "first_quota_error_at").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("__refused").alias("quota_errors"),
        F.count_if(F.col("called_at") > F.col("first_quota_error_at")).alias("calls_after")).select(
        "day", "client_name", "calls", (F.col("calls") / F.col("__all")).alias("day_share"), "quota_errors",
        "first_quota_error_at", "calls_after")


def repeat_failures(failures: DataFrame) -> DataFrame:
    """Collections that failed in two or more distinct runs."""
    agg = failures.groupBy("client_name", "channel_handle", "stage").agg(
        F.count_distinct("run_id").alias("failed_runs"),
        F.min("run_id").alias("first_run"),
        F.max(F.struct("run_id", "message")).alias("__last"))
    return agg.where(F.col("failed_runs") >= 2).select(
        "client_name", "channel_handle", "stage", "failed_runs", "first_run",
        F.col("__last.run_id").alias("last_run"), F.col("__last.message").alias("last_message"))


def latest_run_errors(call_log: DataFrame) -> DataFrame:
    """Failed calls of the run with the newest call finish time, newest first."""
    latest = call_log.agg(F.max(F.struct("finished_at", "run_id")).alias("__l")) \
        .select(F.col("__l.run_id").alias("__run"))
    # A single aggregate row: broadcasting it is always safe.
    errors = call_log.join(F.broadcast(latest), F.col("run_id") == F.col("__run"), "inner") \
        .where(F.col("status") == "error")
    numbered = global_position(errors, [F.col("called_at").desc_nulls_last(), F.col("client_name"),
                                        F.col("endpoint"), F.col("resource"), F.col("page")], name="recency")
    return numbered.select("recency", "run_id",
                         "called_at", "endpoint", "resource", "duration_ms", "http_status",
                         "error_type", "error_message")


def telemetry_load(run_history: DataFrame) -> DataFrame:
    """Stored runs with their times as UTC timestamps; bad times become null."""
    return run_history.select(
        "run_id", parse_instant("started_at").alias("started_at"),
        parse_instant("finished_at").alias("finished_at"),
        parse_instant("ingested_at").alias("ingested_at"),
        *RUN_HISTORY_COLUMNS[4:])


def _newest_first() -> list[F.Column]:
    return [F.col("finished_at").desc_nulls_last(), F.col("run_id").desc()]


def latest_run_health(runs: DataFrame) -> DataFrame:
    """The run that finished last, with its health figures."""
    mapping = F.create_map(*[F.lit(x) for kv in RUN_STATUS_LABELS.items() for x in kv])
    latest = runs.orderBy(*_newest_first()).limit(1)
    return latest.select(
        "run_id", "finished_at", "status",
        F.coalesce(F.try_element_at(mapping, F.col("status")), F.col("status")).alias("status_label"),
        "duration_seconds", "api_calls", "api_errors",
        F.col("successful_channels").alias("channels_done"),
        F.col("requested_channels").alias("channels_requested"))


def data_freshness(runs: DataFrame) -> DataFrame:
    """Newest data time of the last usable run, else of the last run."""
    usable = F.col("status").isin("success", "partial") & F.col("data_latest_at").isNotNull()
    pick = runs.agg(F.max(F.struct(usable.alias("u"), F.col("finished_at"), F.col("run_id"),
                                   F.col("data_latest_at"))).alias("__p"))
    return pick.where(F.col("__p").isNotNull()).select(
        F.col("__p.run_id").alias("run_id"), F.col("__p.data_latest_at").alias("data_latest_at"))


def recent_runs(runs: DataFrame, count: int = RECENT_RUNS) -> DataFrame:
    """The last ``count`` runs, newest first, numbered from 1."""
    latest = runs.orderBy(*_newest_first()).limit(count)
    w = Window.orderBy(*_newest_first())  # over at most ``count`` rows
    return latest.select(
        F.row_number().over(w).cast("bigint").alias("recency"), "run_id", "finished_at", "status",
        "duration_seconds", "requested_channels", "successful_channels", "failed_channels",
        "api_calls", "api_errors", "gold_rows", "error_message")


def capture_instants(captures: DataFrame) -> DataFrame:
    """Layer captures with their instant and stored position (file, row)."""
    return captures.withColumn("__at", parse_instant("captured_at"))


def latest_layer_counts(captures: DataFrame) -> DataFrame:
    """Newest capture of each layer table; at equal instants the later stored row."""
    timed = capture_instants(captures)
    pick = timed.groupBy("layer", "table_name").agg(
        F.max(F.struct("__at", "__file", "__row", "row_count")).alias("__p"))
    return pick.select("layer", "table_name", F.col("__p.__at").alias("captured_at"),
                       F.col("__p.row_count").alias("row_count"))


def layer_growth_series(captures: DataFrame) -> DataFrame:
    """Row change of every layer table between consecutive captures."""
    timed = capture_instants(captures)
    w = Window.partitionBy("layer", "table_name").orderBy("__at", "__file", "__row")
    return timed.select(F.col("__at").alias("captured_at_utc"), "layer", "table_name", "row_count",
                        (F.col("row_count") - F.lag("row_count").over(w)).alias("row_delta"))


def layer_growth(captures: DataFrame, volumes: DataFrame, captured_at: str) -> DataFrame:
    """A new capture of the volumes with row deltas against the newest other capture."""
    at = parse_instant(F.lit(captured_at))
    others = capture_instants(captures).where(~F.coalesce(F.col("__at") == at, F.lit(False)))
    previous = latest_layer_counts(others.drop("__at")).select(
        "layer", "table_name", F.col("row_count").alias("__prev"))
    return volumes.join(previous, ["layer", "table_name"], "left").select(
        at.alias("captured_at"), "layer", "table_name", "file_count", "row_count",
        (F.col("row_count") - F.col("__prev")).alias("row_delta"))
