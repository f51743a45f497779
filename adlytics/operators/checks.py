"""Declarative data-quality checks.

Each check describes the rows that violate it; no violation means a pass.

* Row checks (not null, accepted values, expressions) are predicates over one
  table.  A job that writes the table counts their failures while it writes
  (``row_check_metrics``).  Otherwise all row checks of a table are evaluated in a
  single scan: one aggregate of ``count_if`` columns for the counts, or, when audit
  tables are kept, one write of the failing rows tagged with the checks they fail,
  partitioned by check name.
* Set checks (uniqueness, composite uniqueness, relationships) need a shuffle.
  They aggregate to one row per value before comparing, and a relationship check
  anti-joins the child's *distinct* values to the parent's, then fetches the orphan rows.
  Few missing values are sent to every task; for many, a salted semi join spreads a value
  of many rows over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators.dedupe import repeated_hashes
from adlytics.operators.joins import DEFAULT_BROADCAST_ROWS
from adlytics.operators.writes import write_and_read
from adlytics.session import scratch_path

ERROR = "error"
WARN = "warn"

# Tasks over which the rows of one value are spread when orphans are fetched.
SALTS = 16


@dataclass
class Check:
    """One check over one table.

    ``predicate`` marks failing rows for row checks; ``failing`` builds the
    failing rows (or failing values with counts) for set checks.
    """

    name: str
    table: str
    severity: str = ERROR
    predicate: Column | None = None
    failing: Callable[[], DataFrame] | None = None
    meta: dict = field(default_factory=dict)

    @property
    def is_row_check(self) -> bool:
        return self.predicate is not None


# Row checks ---------------------------------------------------------------


def not_null(table: str, column: str, name: str | None = None, severity: str = ERROR) -> Check:
    return Check(name or f"not_null_{table}_{column}", table, severity, F.col(column).isNull(),
                 meta={"kind": "not_null", "column": column})


def accepted_values(table: str, column: str, values: Sequence, name: str | None = None,
                    severity: str = ERROR) -> Check:
    """Non-null values outside ``values`` fail; comparison is exact."""
    pred = F.col(column).isNotNull() & ~F.col(column).isin(*values)
    return Check(name or f"accepted_values_{table}_{column}", table, severity, pred,
                 meta={"kind": "accepted_values", "column": column})


def expression(table: str, rule: Column, name: str, severity: str = ERROR) -> Check:
    """Rows where ``rule`` is false fail; a null rule passes."""
    return Check(name, table, severity, F.coalesce(~rule, F.lit(False)),
                 meta={"kind": "expression"})


# Set checks ---------------------------------------------------------------


def repeated_values(df: DataFrame, columns: Sequence[str], skip_nulls: bool) -> DataFrame:
    """Values (or combinations) held by more than one row, with their row counts.

    Hashes are counted first, as they take far less room in a shuffle than long keys.  If few
    repeat, only the rows that have these are grouped by the values themselves.
    """
    src = df
    if skip_nulls:
        for c in columns:
            src = src.where(F.col(c).isNotNull())
    repeated = repeated_hashes(src, columns)
    if repeated is not None:
        src = src.join(repeated, F.xxhash64(*columns) == F.col("repeated_hash"), "left_semi")
    return (src.groupBy(*columns).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1))


def unique(table: str, df_fn: Callable[[], DataFrame], column: str, name: str | None = None,
           severity: str = ERROR) -> Check:
    """Distinct non-null values occurring in more than one row fail (one row per value)."""
    return Check(name or f"unique_{table}_{column}", table, severity,
                 failing=lambda: repeated_values(df_fn(), [column], skip_nulls=True),
                 meta={"kind": "unique", "column": column})


def unique_combination(table: str, df_fn: Callable[[], DataFrame], columns: Sequence[str],
                       name: str, severity: str = ERROR) -> Check:
    """Combinations held by more than one row fail; nulls group together."""
    return Check(name, table, severity,
                 failing=lambda: repeated_values(df_fn(), list(columns), skip_nulls=False),
                 meta={"kind": "unique_combination"})


def orphans(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent ``field_name`` value.

    The values without a parent are stored first: if there are few, each task compares its own child
    rows with them, and no child row is shuffled.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    parents = parent.select(F.col(field_name).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = write_and_read(values.join(parents, column, "left_anti").select(column),
                             scratch_path(child.sparkSession, "values-without-parent"))
    if missing.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS:
        return child.join(F.broadcast(missing), column, "left_semi").select(*child.columns)
    missing = missing.select(column, F.explode(
        F.lit(list(range(SALTS))).cast("array<long>")).alias("__salt"))
    salted = child.withColumn("__salt", F.monotonically_increasing_id() % SALTS)
    return salted.join(missing, [column, "__salt"], "left_semi").select(*child.columns)


def relationship(table: str, child_fn: Callable[[], DataFrame], column: str,
                 parent_table: str, parent_fn: Callable[[], DataFrame], field_name: str,
                 name: str | None = None, severity: str = ERROR) -> Check:
    return Check(name or f"relationships_{table}_{column}__{parent_table}", table, severity,
                 failing=lambda: orphans(child_fn(), column, parent_fn(), field_name),
                 meta={"kind": "relationship", "column": column, "parent": parent_table})


# Evaluation ---------------------------------------------------------------

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def _status(severity: Column, failures: Column) -> Column:
    return (F.when(failures == 0, F.lit("pass"))
            .when(severity == WARN, F.lit("warn"))
            .otherwise(F.lit("fail")))


def row_check_metrics(checks: Sequence[Check]) -> dict[str, dict[str, Column]]:
    """By table, an aggregate for each row check that counts its failures."""
    metrics: dict[str, dict[str, Column]] = {}
    for check in checks:
        if check.is_row_check:
            metrics.setdefault(check.table, {})[check.name] = F.count_if(check.predicate)
    return metrics


def _row_check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    counts = df.agg(*[F.count_if(c.predicate).alias(f"c{i}") for i, c in enumerate(checks)])
    stack = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, failures)")


def _audit_row_checks(df: DataFrame, checks: list[Check], path: str) -> None:
    failed = F.filter(F.array(*[F.when(c.predicate, F.lit(c.name)) for c in checks]),
                      lambda x: x.isNotNull())
    tagged = (df.withColumn("__failed", failed).where(F.size("__failed") > 0)
              .select(F.explode("__failed").alias("check_name"), *[F.col(f"`{c}`") for c in df.columns]))
    tagged.write.mode("overwrite").partitionBy("check_name").parquet(path)


def evaluate(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], checks: list[Check],
             audit_root: str | None = None, counted: Mapping[str, Mapping[str, int]] = {},
             parallel_jobs: int = 4) -> DataFrame:
    """Evaluate ``checks``; return table_name, check_name, severity, failures, status.

    ``counted`` holds, by table, the failures of row checks that were counted while the table
    was written.  Such a table is read again only for audit rows of checks that failed.

    With ``audit_root`` the failing rows of every check are written below it
    (row checks of a table share one folder, partitioned by check name) and the
    counts are read back from those audit tables, so each source is scanned once.
    The audit writes are independent Spark jobs; up to ``parallel_jobs`` of them
    are submitted at once so the cluster is not left idle between small jobs.
    """
    parts: list[Callable[[], DataFrame]] = []
    writes: list[Callable[[], None]] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.is_row_check:
            by_table.setdefault(c.table, []).append(c)

    def row_counts_from_audit(table, schema, path, row_checks):
        written = spark.read.schema(schema).parquet(path)
        counts = written.groupBy("check_name").agg(F.count("*").alias("failures"))
        names = spark.createDataFrame([(c.name,) for c in row_checks], "check_name string")
        counts = names.join(counts, "check_name", "left").select(
            "check_name", F.coalesce("failures", F.lit(0)).alias("failures"))
        return counts.select(F.lit(table).alias("table_name"), "check_name", "failures")

    def set_counts(check, failing):
        return failing.agg(F.count("*").alias("failures")).select(
            F.lit(check.table).alias("table_name"), F.lit(check.name).alias("check_name"), "failures")

    for table, row_checks in by_table.items():
        df = tables[table]()
        if table in counted:
            failures = [(table, c.name, counted[table][c.name]) for c in row_checks]
            failed = [c for c in row_checks if counted[table][c.name]]
            if audit_root and failed:
                writes.append(lambda df=df, failed=failed, path=f"{audit_root}/{table}__row_checks":
                              _audit_row_checks(df, failed, path))
            parts.append(lambda failures=failures: spark.createDataFrame(
                failures, "table_name string, check_name string, failures long"))
        elif audit_root:
            path = f"{audit_root}/{table}__row_checks"
            writes.append(lambda df=df, row_checks=row_checks, path=path:
                          _audit_row_checks(df, row_checks, path))
            schema = T.StructType(df.schema.fields + [T.StructField("check_name", T.StringType())])
            parts.append(lambda t=table, s=schema, p=path, r=row_checks: row_counts_from_audit(t, s, p, r))
        else:
            counts = _row_check_counts(df, row_checks).select(
                F.lit(table).alias("table_name"), "check_name", "failures")
            parts.append(lambda counts=counts: counts)
    set_checks = [c for c in checks if not c.is_row_check]
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        found = list(pool.map(lambda check: check.failing(), set_checks))
    for c, failing in zip(set_checks, found):
        if audit_root:
            path = f"{audit_root}/{c.name}"
            writes.append(lambda failing=failing, path=path:
                          failing.write.mode("overwrite").parquet(path))
            parts.append(lambda c=c, schema=failing.schema, path=path:
                         set_counts(c, spark.read.schema(schema).parquet(path)))
        else:
            parts.append(lambda c=c, failing=failing: set_counts(c, failing))
    if writes:
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            for future in [pool.submit(w) for w in writes]:
                future.result()
    frames = [build() for build in parts]
    severities = spark.createDataFrame([(c.name, c.severity, i) for i, c in enumerate(checks)],
                                       "check_name string, severity string, position int")
    counts = frames[0]
    for frame in frames[1:]:
        counts = counts.unionByName(frame)
    result = severities.join(counts, "check_name").select(
        "table_name", "check_name", "severity", F.col("failures").cast("bigint").alias("failures"),
        _status(F.col("severity"), F.col("failures")).alias("status"), "position")
    return result.orderBy("position").drop("position")
