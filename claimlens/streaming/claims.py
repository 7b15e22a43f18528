"""Streaming claim jobs.

Claims are read with ``readStream`` from the claim tables' folder; progress is
kept in a checkpoint folder so a restart neither loses nor repeats input.  What a job
has to remember of earlier claims lies in Spark's state store.  Results are
appended from ``foreachBatch``, each batch's output in a folder named after the batch id: a batch replayed after a failure
finds its folder complete and writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import joined_key, week_index
from claimlens.operators.merge import _fs
from claimlens.schemas import CLAIM_SCHEMAS, CLAIM_TABLES, CODE_KEY, INPATIENT, OUTPATIENT
from claimlens.session import new_work_dir
from claimlens.sources.tables import table_path


def claim_stream(spark: SparkSession, source_dir: str, kinds=(INPATIENT, OUTPATIENT), columns=None) -> DataFrame:
    """Raw claim versions of the given kinds as a stream, tagged with PatientType."""
    frames = []
    for kind in kinds:
        path = table_path(source_dir, CLAIM_TABLES[kind])
        fs, p = _fs(spark, path)
        reader = spark.readStream.schema(CLAIM_SCHEMAS[kind])
        if fs.getFileStatus(p).isDirectory():
            s = reader.parquet(path)
        else:
            # A table stored as one file: watch its folder for that file name.
            s = reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
        s = s.withColumn("PatientType", F.lit(kind))
        frames.append(s.select(*(columns or s.columns)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def _batches(spark: SparkSession, folder: str) -> list[str]:
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and _committed(spark, f"{folder}/{name}"):
            out.append(f"{folder}/{name}")
    return sorted(out, key=lambda p: int(p.rsplit("=", 1)[1]))


def _read_all(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    paths = _batches(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _write_once(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> None:
    path = f"{folder}/batch={batch_id}"
    if not _committed(spark, path):
        df.write.mode("overwrite").parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_weekly_provider_claims(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Claims per provider and claim week.  A version is on time when it is received within
    30 days of the claim's end; each claim counts once, by its first on-time version.

    Rows may come in any order.  The state store keeps the first version seen of every
    claim, and each batch appends the claims whose first version it changed.  No
    watermark drops that state, since an earlier version may still come."""
    work = work_dir or new_work_dir(spark, "stream_weekly_provider_claims")
    s = claim_stream(spark, source_dir, columns=["PatientType", "ClaimID", "Provider", "ClaimStartDt", "ClaimEndDt",
                                                 "received_at"])
    on_time = s.where(F.col("received_at") < F.date_add("ClaimEndDt", 31).cast("timestamp_ntz"))
    first = F.min(F.struct("received_at", "Provider", "ClaimStartDt")).alias("first")
    out = f"{work}/first_versions"

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_once(spark, batch, out, batch_id)

    q = (on_time.groupBy("PatientType", "ClaimID").agg(first).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    rows = _read_all(spark, out, "PatientType string, ClaimID string, "
                                 "first struct<received_at: timestamp_ntz, Provider: string, ClaimStartDt: date>")
    firsts = rows.groupBy("PatientType", "ClaimID").agg(F.min("first").alias("first")).select("first.*")
    return firsts.groupBy("Provider", week_index("ClaimStartDt").alias("week")).agg(F.count(F.lit(1)).alias("claims"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUP = ["BeneID", "Provider", "code_key"]  # of duplicate claims


def _run_stateful(rows: DataFrame, out: str, checkpoint: str) -> None:
    """Take in all that has arrived for ``rows``; each batch appends the rows it changed to ``out``."""
    spark = rows.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the store that holds more than fits in memory
    try:
        _run(rows.writeStream.outputMode("update").foreachBatch(lambda batch, n: _write_once(spark, batch, out, n))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _remembered(rows: DataFrame, key: list[str], item: str) -> DataFrame:
    """Per ``key`` with new rows, ``seen``: when each ``item`` was received, now or in an earlier batch.
    ``new`` marks what this batch brought; all rows of a batch bear the same time."""
    seen = rows.withColumn("batch", F.current_timestamp()).groupBy(*key).agg(
        F.collect_set(F.struct("received_at", F.col(item).alias("item"), "batch")).alias("seen"))
    return seen.withColumn("now", F.current_timestamp()).withColumn("seen", F.transform("seen", lambda r: F.struct(
        r.received_at.alias("received_at"), r.item.alias("item"), (r.batch == F.col("now")).alias("new"))))


def stream_provider_edges(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the shared-physician provider graph current as claims arrive, in any order; each
    edge carries the receipt time at which its two providers first shared a physician.

    A first stream reduces claims to the time at which each provider first named a physician.
    A second one follows those times and pairs a physician's new providers with all known ones."""
    work = work_dir or new_work_dir(spark, "stream_provider_edges")
    pair = ["AttendingPhysician", "Provider"]
    s = claim_stream(spark, source_dir, columns=[*pair, "received_at"]).where(F.col("AttendingPhysician").isNotNull())
    _run_stateful(s.groupBy(*pair).agg(F.min("received_at").alias("received_at")), f"{work}/named", f"{work}/checkpoint-named")
    edges = "src string, dst string, since timestamp_ntz"
    if _batches(spark, f"{work}/named"):
        named = spark.readStream.schema("AttendingPhysician string, Provider string, received_at timestamp_ntz").option(
            "recursiveFileLookup", True).parquet(f"{work}/named")
        known = _remembered(named, ["AttendingPhysician"], "Provider").where(F.size("seen") > 1)
        pairs = known.select("seen", F.explode(F.filter("seen", lambda r: r.new)).alias("a")).select("a", F.explode("seen").alias("b"))
        _run_stateful(pairs.where("a.item != b.item").select(
            F.least("a.item", "b.item").alias("src"), F.greatest("a.item", "b.item").alias("dst"),
            F.greatest("a.received_at", "b.received_at").alias("since")), f"{work}/changes", f"{work}/checkpoint")
    return _read_all(spark, f"{work}/changes", edges).groupBy("src", "dst").agg(F.min("since").alias("since"))


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """The groups of two or more claims that a batch touched: distinct claims so far, the earliest
    receipt of the second one, and whether this batch was the first to bring two."""
    claims = lambda seen: F.size(F.array_distinct(F.transform(seen, lambda r: r.item)))
    others = F.filter("seen", lambda r: r.item != F.array_min("seen").item)  # than the claim received first
    return _remembered(rows, GROUP, "ClaimID").where(F.size("seen") > 1).select(
        *GROUP, claims("seen").cast("bigint").alias("claims"), F.array_min(others).received_at.alias("first_alert_at"),
        (claims(F.filter("seen", lambda r: ~r.new)) < 2).alias("alert")).where("claims > 1")


def stream_duplicate_alerts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alert once per group of outpatient claims sharing patient, provider and codes, when its
    second distinct claim arrives.  Returns every group that raised an alert, with its claims so
    far and the time at which the second of them was received, whatever order they came in.

    Each batch appends the groups of two or more claims that it touched; ``alert`` is true in a
    group's first row alone."""
    work = work_dir or new_work_dir(spark, "stream_duplicate_alerts")
    s = claim_stream(spark, source_dir, kinds=(OUTPATIENT,), columns=["ClaimID", "BeneID", "Provider", "received_at", *CODE_KEY])
    rows = s.select("BeneID", "Provider", joined_key(CODE_KEY).alias("code_key"), "ClaimID", "received_at")
    _run_stateful(duplicate_groups(rows), f"{work}/changes", f"{work}/checkpoint")
    # Counts only grow and times only move back, so these give each group's last row.
    schema = "BeneID string, Provider string, code_key string, claims bigint, first_alert_at timestamp_ntz, alert boolean"
    return _read_all(spark, f"{work}/changes", schema).groupBy(*GROUP).agg(
        F.max("claims").alias("claims"), F.min("first_alert_at").alias("first_alert_at"))
