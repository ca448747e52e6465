"""Structured Streaming jobs for the month-end tables.

Deliveries and register entries arrive continuously. Each stream reads its
inputs as Parquet file streams and handles every micro-batch with
``foreachBatch``:

* **Ingest** writes the batch's rows into a partition named after the batch
  id, overwriting that partition only. A batch replayed after a stop (its id
  was not committed to the checkpoint) therefore replaces its own rows, so
  restarts neither lose nor repeat rows. The lines of a loose file may arrive in
  several batches. Each batch keeps its lines, and one that brings more lines of a
  file builds that whole file again; its rows from earlier batches no longer count.
* **Refresh** keeps the reconciliation and Report 1 current. The fee carry and the
  credit match work inside a *group*, the movements of one client, bank and currency. A
  batch works out register fullness again only for the groups that its rows belong to;
  their rows from earlier batches no longer count. Report 1 follows from changes: for the
  transaction ids that a batch touches, it stores what their entries add to each month now
  less what they added before. Bank fees count by their largest value, so entries are
  counted per fee, and one whose count falls to zero drops out. Late rows are never
  dropped: nothing depends on a watermark.

* **Alerts** tell which credits had no register entry days after their delivery. They are
  worked out again for the groups whose statements, entries or bookings a batch brings.
  Each holds its deadline, so it is raised when that time comes, without another batch,
  and a late booking closes it.

All tables only grow by one partition per batch, so the state before a batch can be read at
any time. Stop and restart at any point: the checkpoint replays the unfinished batch,
which overwrites its own partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.parsing import strip_account_suffix
from ledgerflow.operators import reconcile, reports, validation
from ledgerflow.operators.reconcile import FULLNESS_COLUMNS, GROUP_KEYS
from ledgerflow.operators.register import TYPED_REGISTER_COLUMNS
from ledgerflow.operators.statements import STATEMENT_COLUMNS
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.tables import Inputs, tariff_table

GROUP_BUCKETS = 16

SOURCE_KEY = ("source", "source_id")

# Bank fees count by their largest value, so changes are kept apart by fee.
CHANGE_KEYS = ("year_month", "provider_name", "currency", "outcome_service_banks")
CHANGE_SUMS = (*[m for m in reports.MEASURES if m != "outcome_service_banks"], "income", "outcome")

ALERT_COLUMNS = ("member", "record_no", "received_at", "deadline", "booked_at")
ARCHIVE_COLUMNS = ("archive_id", "archive_name", "received_at", "content")
LINE_COLUMNS = ("file_id", "member_name", "line_no", "received_at", "text")
REGISTER_COLUMNS = (
    "row_no", "account_name", "datetime", "transaction_id", "provider_id", "provider_name",
    "operation_type", "currency", "amount", "commission", "commentary",
)


@dataclass(frozen=True)
class StreamSources:
    """Paths (or globs) of the arriving tables, and the fixed lookup tables."""

    archives: str | None
    lines: str | None
    register: str | None
    tariffs: DataFrame
    providers: DataFrame
    currency_codes: DataFrame
    max_files_per_trigger: int | None = None
    bookings: str | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(path)


@dataclass(frozen=True)
class StreamTables:
    """Where the streams keep their tables and checkpoints."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def _group_bucket(client, provider, currency, buckets: int = GROUP_BUCKETS):
    return F.pmod(F.xxhash64(client, provider, currency), F.lit(buckets)).cast("int")


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; an empty frame of ``schema`` when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A write without rows leaves a folder without any file to take a schema from.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def _earlier_lines(lines: DataFrame, batch_id: int, out: StreamTables) -> tuple[DataFrame, DataFrame, list[int]]:
    """Lines that earlier batches brought of the files in ``lines``, those files' ids, and the batches.

    Keeps this batch's lines for later ones. Only batches that hold a line of one of
    these files are read, which are none unless a file arrived in pieces.
    """
    spark = lines.sparkSession
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    _overwrite(lines.select(*LINE_COLUMNS, bid), out.lines, ["batch_id"])
    _overwrite(lines.select("file_id", bid).distinct(), out.line_files, ["batch_id"])
    seen = _read_or_empty(spark, out.line_files, "file_id bigint, batch_id bigint")
    again = seen.filter(F.col("batch_id") < batch_id).join(lines.select("file_id").distinct(), "file_id", "left_semi")
    batches = [row[0] for row in again.select("batch_id").distinct().collect()]
    kept = _read_or_empty(spark, out.lines, lines.withColumn("batch_id", bid).schema).filter(F.col("batch_id").isin(batches))
    files = again.select("file_id").distinct()
    return kept.join(files, "file_id", "left_semi").select(*LINE_COLUMNS), files, batches


def _latest(rows: DataFrame, marks: DataFrame, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """``rows`` less those of batches after which their ``keys`` were worked out again, as of batch ``upto``."""
    if upto is not None:
        rows, marks = (df.filter(F.col("batch_id") <= upto) for df in (rows, marks))
    newest = marks.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return rows
    # No mark is later than the newest batch, so only rows of earlier ones have to meet the marks.
    last = marks.groupBy(*keys).agg(F.max("batch_id").alias("__last"))
    current = F.col("__last").isNull() | (F.col("batch_id") >= F.col("__last"))
    earlier = rows.filter(F.col("batch_id") < newest).join(last, list(keys), "left").filter(current).drop("__last")
    return earlier.unionByName(rows.filter(F.col("batch_id") >= newest))


def _in_force(rows: DataFrame, out: StreamTables) -> DataFrame:
    """``rows`` of statement files less those of files that a later batch built again."""
    rebuilt = _read_or_empty(rows.sparkSession, out.rebuilt_files, "source string, source_id bigint, batch_id bigint")
    return _latest(rows, rebuilt, SOURCE_KEY)


def _arrivals(spark: SparkSession, src: StreamSources, statements: bool, register: bool, bookings: bool = False) -> DataFrame:
    """One stream of all arriving rows, tagged by ``kind``, as a union of file streams."""
    parts = []
    if statements and src.archives:
        parts.append(src.read(spark, src.archives).select(F.lit("archive").alias("kind"), *ARCHIVE_COLUMNS))
    if statements and src.lines:
        parts.append(src.read(spark, src.lines).select(F.lit("loose").alias("kind"), *LINE_COLUMNS))
    if register and src.register:
        reg = src.read(spark, src.register)
        parts.append(reg.select(F.lit("register").alias("kind"), *[F.col(c).alias(f"r_{c}") for c in REGISTER_COLUMNS]))
    if bookings and src.bookings:
        parts.append(src.read(spark, src.bookings).select(F.lit("booking").alias("kind"), F.col("row_no").alias("booked_row_no"), "booked_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _batch_inputs(batch: DataFrame, src: StreamSources) -> Inputs:
    archives = batch.filter(F.col("kind") == "archive").select(*ARCHIVE_COLUMNS) if "archive_id" in batch.columns else None
    lines = batch.filter(F.col("kind") == "loose").select(*LINE_COLUMNS) if "file_id" in batch.columns else None
    spark = batch.sparkSession
    if archives is None:
        archives = spark.createDataFrame([], "archive_id bigint, archive_name string, received_at timestamp_ntz, content binary")
    if lines is None:
        lines = spark.createDataFrame([], "file_id bigint, member_name string, line_no int, received_at timestamp_ntz, text string")
    if "r_row_no" in batch.columns:
        register = batch.filter(F.col("kind") == "register").select(
            *[F.col(f"r_{c}").alias(c) for c in REGISTER_COLUMNS])
    else:
        register = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in REGISTER_COLUMNS))
    return Inputs(archives=archives, lines=lines, register=register, tariffs=tariff_table(src.tariffs),
                  providers=src.providers, currency_codes=src.currency_codes)


def _ingest(batch: DataFrame, batch_id: int, src: StreamSources, out: StreamTables) -> tuple[DataFrame, DataFrame]:
    """Write this batch's statements, register rows and their errors.

    Returns the statement rows that are new or no longer count, and the new register rows.
    """
    inputs = _batch_inputs(batch, src)
    earlier, files, batches = _earlier_lines(inputs.lines, batch_id, out)
    inputs = replace(inputs, lines=inputs.lines.unionByName(earlier))
    m = MonthEnd(batch.sparkSession, None, inputs=inputs)
    try:
        new_s, new_r = _write_batch(m, batch_id, inputs, out)
    finally:
        m.release()
    rebuilt = files.select(F.lit("loose").alias("source"), F.col("file_id").alias("source_id"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    old = batch.sparkSession.read.parquet(out.statements) if batches else new_s
    old = old.filter(F.col("batch_id").isin(batches)).join(rebuilt.select("source", "source_id"), ["source", "source_id"], "left_semi")
    _overwrite(rebuilt, out.rebuilt_files, ["batch_id"])
    return new_s.unionByName(old), new_r


def _write_batch(m: MonthEnd, batch_id: int, inputs: Inputs, out: StreamTables) -> tuple[DataFrame, DataFrame]:
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    statements = m.statements_with_source.select(
        *SOURCE_KEY, "received_at", *STATEMENT_COLUMNS, _group_bucket(F.col("client_name"), F.col("provider_name"), F.col("currency")).alias("group_bucket"), bid)
    typed = m.typed_register.select(
        *TYPED_REGISTER_COLUMNS,
        _group_bucket(strip_account_suffix("account_name"), F.col("provider_name"), F.col("currency")).alias("group_bucket"),
        bid,
    )
    s_err = validation.statement_validation_errors(m.raw_statements, inputs.currency_codes, SOURCE_KEY).withColumn("batch_id", bid)
    r_err = validation.register_validation_errors(inputs.register, inputs.currency_codes).withColumn("batch_id", bid)
    _overwrite(statements, out.statements, ["group_bucket", "batch_id"])
    _overwrite(s_err, out.statement_validation_errors, ["batch_id"])
    _overwrite(typed, out.register, ["group_bucket", "batch_id"])
    _overwrite(r_err, out.register_validation_errors, ["batch_id"])
    spark = m.spark
    new_s = _read_or_empty(spark, out.statements, statements.schema).filter(F.col("batch_id") == batch_id)
    new_r = _read_or_empty(spark, out.register, typed.schema).filter(F.col("batch_id") == batch_id)
    return new_s, new_r


def _of_groups(rows: DataFrame, groups: DataFrame, client: Column) -> DataFrame:
    same = (client == F.col("__client")) & (F.col("provider_name") == F.col("__provider")) & (F.col("currency") == F.col("__currency"))
    return rows.join(groups.toDF("__client", "__provider", "__currency"), same, "left_semi")


def _mark_groups(touched: DataFrame, batch_id: int, path: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """Store which groups this batch works out again. Returns all such marks, this batch's groups and their buckets."""
    _overwrite(touched.dropna().distinct().withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["batch_id"])
    marks = _read_or_empty(touched.sparkSession, path, "client_name string, provider_name string, currency string, batch_id bigint")
    groups = marks.filter(F.col("batch_id") == batch_id).select(*GROUP_KEYS)
    return marks, groups, [r[0] for r in groups.select(_group_bucket(*map(F.col, GROUP_KEYS))).distinct().collect()]


def _group_rows(groups: DataFrame, buckets: list[int], new_s: DataFrame, new_r: DataFrame, out: StreamTables) -> tuple[DataFrame, DataFrame]:
    """All statements in force and all register entries of ``groups``."""
    spark, in_buckets = groups.sparkSession, F.col("group_bucket").isin(buckets)
    statements = _in_force(_read_or_empty(spark, out.statements, new_s.schema), out).filter(in_buckets)
    register = _read_or_empty(spark, out.register, new_r.schema).filter(in_buckets)
    return _of_groups(statements, groups, F.col("client_name")), _of_groups(register, groups, strip_account_suffix("account_name"))


def _refresh(spark: SparkSession, batch_id: int, new_s: DataFrame, new_r: DataFrame, src: StreamSources,
             out: StreamTables, report: bool) -> None:
    """Work out fullness again for the touched groups, and how that changes the months."""
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    client = strip_account_suffix("account_name")
    touched = new_s.select(*GROUP_KEYS).union(new_r.select(client, "provider_name", "currency"))
    marks, groups, buckets = _mark_groups(touched, batch_id, out.fullness_groups)
    if buckets:
        statements, register = _group_rows(groups, buckets, new_s, new_r, out)
        credits = reconcile.bank_credits(statements.select(*STATEMENT_COLUMNS))
        full = reconcile.register_fullness(credits, register.select(*TYPED_REGISTER_COLUMNS))
        _overwrite(full.select("*", bid), out.fullness, ["batch_id"])
    if report:
        _write_changes(spark, batch_id, marks, groups, new_r, src, out)


def _write_changes(spark: SparkSession, batch_id: int, marks: DataFrame, groups: DataFrame, new_r: DataFrame,
                   src: StreamSources, out: StreamTables) -> None:
    """Store by how much this batch changes each month's sums, per provider, currency and bank fee."""
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    fullness = _read_or_empty(spark, out.fullness, "client_name string, provider_name string, currency string, "
                              "transaction_id_register string, commission_banks decimal(18,4), batch_id bigint")
    register = _read_or_empty(spark, out.register, new_r.schema)
    booked = _of_groups(fullness, groups, F.col("client_name")).select("transaction_id_register")
    ids = booked.union(new_r.select("transaction_id")).dropna().distinct()
    _overwrite(ids.select("*", bid), out.changed_ids, ["batch_id"])
    ids = _read_or_empty(spark, out.changed_ids, "transaction_id_register string, batch_id bigint")
    ids = ids.filter(F.col("batch_id") == batch_id).select("transaction_id_register")

    def totals(upto: int, also: DataFrame) -> DataFrame:
        """What the entries with these ids, and those of ``also``, add to the months as of batch ``upto``."""
        entries = register.filter(F.col("batch_id") <= upto).join(ids, F.col("transaction_id") == F.col("transaction_id_register"), "left_semi")
        credits = _latest(fullness, marks, GROUP_KEYS, upto).join(ids, "transaction_id_register", "left_semi")
        return reports.entry_totals(entries.unionByName(also), credits, tariff_table(src.tariffs), src.providers)

    # Entries without an id have no credits, so only new ones change anything.
    now = totals(batch_id, new_r.filter(F.col("transaction_id").isNull())).withColumn("entries", F.lit(1))
    before = totals(batch_id - 1, new_r.limit(0)).withColumn("entries", F.lit(-1))
    change = lambda c: F.coalesce(F.sum(F.col(c) * F.col("entries")), F.lit(0)).cast(reports.SUM).alias(c)
    changes = now.unionByName(before).groupBy(*CHANGE_KEYS).agg(F.sum("entries").alias("entries"), *map(change, CHANGE_SUMS))
    _overwrite(changes.select("*", bid), out.month_changes, ["batch_id"])


def _refresh_alerts(batch: DataFrame, batch_id: int, new_s: DataFrame, new_r: DataFrame, out: StreamTables, wait_days: int) -> None:
    """Work out alerts again for the groups whose statements, entries or bookings have changed."""
    spark, bid = batch.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
    new_b = batch.filter(F.col("kind") == "booking").select(F.col("booked_row_no").alias("row_no"), "booked_at", bid)
    _overwrite(new_b, out.bookings, ["batch_id"])
    bookings = _read_or_empty(spark, out.bookings, new_b.schema)
    # A booking may come before its entry or after it.
    booked = _read_or_empty(spark, out.register, new_r.schema).join(new_b.select("row_no"), "row_no", "left_semi")
    client = strip_account_suffix("account_name")
    touched = new_s.select(*GROUP_KEYS)
    for entries in (new_r, booked):
        touched = touched.union(entries.select(client, "provider_name", "currency"))
    _, groups, buckets = _mark_groups(touched, batch_id, out.alert_groups)
    if buckets:
        statements, register = _group_rows(groups, buckets, new_s, new_r, out)
        credits = reconcile.credits_only(statements).select("received_at", *STATEMENT_COLUMNS)
        late = reconcile.overdue_credits(credits, register.join(bookings.select("row_no", "booked_at"), "row_no", "left"), wait_days)
        _overwrite(late.select(*GROUP_KEYS, *ALERT_COLUMNS, bid), out.alerts, ["batch_id"])


def _run(query_stream: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    w = query_stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger).start()


def start_statement_ingest(spark: SparkSession, src: StreamSources, out: StreamTables,
                           trigger: dict | None = None) -> StreamingQuery:
    """Continuously consolidate arriving statement files into ``out.statements``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _ingest(batch, batch_id, src, out)
        finally:
            batch.unpersist()

    return _run(_arrivals(spark, src, True, False), handle, out.statement_checkpoint, trigger or {"availableNow": True})


def start_register_ingest(spark: SparkSession, src: StreamSources, out: StreamTables,
                          trigger: dict | None = None) -> StreamingQuery:
    """Continuously type and validate arriving register entries into ``out.register``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _ingest(batch, batch_id, src, out)
        finally:
            batch.unpersist()

    return _run(_arrivals(spark, src, False, True), handle, out.register_checkpoint, trigger or {"availableNow": True})


def start_month_end_refresh(spark: SparkSession, src: StreamSources, out: StreamTables,
                            report: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Ingest everything that arrives and keep fullness (and Report 1's base) current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_s, new_r = _ingest(batch, batch_id, src, out)
            _refresh(batch.sparkSession, batch_id, new_s, new_r, src, out, report)
        finally:
            batch.unpersist()

    return _run(_arrivals(spark, src, True, True), handle, out.refresh_checkpoint, trigger or {"availableNow": True})


def start_unbooked_alerts(spark: SparkSession, src: StreamSources, out: StreamTables, wait_days: int = 3,
                          trigger: dict | None = None) -> StreamingQuery:
    """Ingest everything that arrives and keep the alerts for unbooked credits current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new_s, new_r = _ingest(batch, batch_id, src, out)
            _refresh_alerts(batch, batch_id, new_s, new_r, out, wait_days)
        finally:
            batch.unpersist()

    return _run(_arrivals(spark, src, True, True, True), handle, out.alert_checkpoint, trigger or {"availableNow": True})


def alerts_table(spark: SparkSession, out: StreamTables, at: datetime | None = None) -> DataFrame:
    """Alerts raised by the time ``at``, open (``booked_at`` is NULL) or closed; without it, all that ever will be."""
    columns = "client_name string, provider_name string, currency string, member string, record_no int, " \
        "received_at timestamp_ntz, deadline timestamp_ntz, booked_at timestamp_ntz, batch_id bigint"
    marks = spark.read.parquet(out.alert_groups)
    alerts = _latest(_read_or_empty(spark, out.alerts, columns), marks, GROUP_KEYS).select(*ALERT_COLUMNS)
    if at is None:
        return alerts
    now = F.lit(at.isoformat(" ")).cast("timestamp_ntz")
    return alerts.filter(F.col("deadline") < now).withColumn("booked_at", F.when(F.col("booked_at") <= now, F.col("booked_at")))


def statements_table(spark: SparkSession, out: StreamTables) -> DataFrame:
    return _in_force(spark.read.parquet(out.statements), out).select(*STATEMENT_COLUMNS)


def statement_errors_table(spark: SparkSession, out: StreamTables) -> DataFrame:
    return _in_force(spark.read.parquet(out.statement_validation_errors), out).drop(*SOURCE_KEY, "batch_id")


def register_table(spark: SparkSession, out: StreamTables) -> DataFrame:
    return spark.read.parquet(out.register).select(*TYPED_REGISTER_COLUMNS)


def fullness_table(spark: SparkSession, out: StreamTables) -> DataFrame:
    return _latest(spark.read.parquet(out.fullness), spark.read.parquet(out.fullness_groups), GROUP_KEYS).select(*FULLNESS_COLUMNS)


def turnover_table(spark: SparkSession, out: StreamTables) -> DataFrame:
    sums = [F.sum(c).cast(reports.SUM).alias(c) for c in CHANGE_SUMS]
    months = spark.read.parquet(out.month_changes).groupBy(*CHANGE_KEYS).agg(F.sum("entries").alias("entries"), *sums)
    return reports.turnover_report(reports.monthly_base(months.filter("entries > 0")))


__all__ = [
    "StreamSources",
    "StreamTables",
    "alerts_table",
    "fullness_table",
    "register_table",
    "start_month_end_refresh",
    "start_register_ingest",
    "start_statement_ingest",
    "start_unbooked_alerts",
    "statement_errors_table",
    "statements_table",
    "turnover_table",
]
