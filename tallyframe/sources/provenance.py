"""Provenance: order-independent dataset digests, manifests, reconciliation, finite gates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import written_rows

# Row digests are cut into four 60-bit chunks whose exact sums (decimal) are
# combined into the dataset digest; sums do not depend on row order or splits.
_CHUNKS = 4
_CHUNK_HEX = 15

VIOLATION_REASONS = [
    "missing dataset", "missing manifest key", "row count mismatch", "digest mismatch", "non-finite value",
]
MANIFEST_SCHEMA = "dataset string, url string, rows bigint, retrieved_at timestamp, sha256 string"


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's canonical JSON (nulls kept as null fields).

    Timestamps count as microseconds since 1970, so every change shows and the session's
    time zone does not matter.
    """
    fields = [
        F.unix_micros(f"`{f.name}`").alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f"`{f.name}`")
        for f in df.schema
    ]
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.sha2(payload, 256)


def _digest_sums(df: DataFrame) -> list[F.Column]:
    """Row count and exact sums of row digests. They add up over any split of the rows."""
    h = row_digest(df)
    chunks = [F.sum(F.conv(F.substring(h, 1 + i * _CHUNK_HEX, _CHUNK_HEX), 16, 10).cast("decimal(38,0)")).alias(f"_c{i}") for i in range(_CHUNKS)]
    return [F.count(F.lit(1)).alias("rows"), *chunks]


def _digest_of_sums() -> F.Column:
    parts = [F.col("rows").cast("string")] + [F.coalesce(F.col(f"_c{i}").cast("string"), F.lit("0")) for i in range(_CHUNKS)]
    return F.sha2(F.concat_ws(":", *parts), 256).alias("sha256")


def content_digest(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``sha256``, equal for the same multiset of rows in any order."""
    return df.agg(*_digest_sums(df)).select("rows", _digest_of_sums())


FILE_SUMS = "file string, modified timestamp, bytes bigint, rows bigint, " + ", ".join(f"_c{i} decimal(38,0)" for i in range(_CHUNKS))


def manifest_from_files(spark, dataset: str, path: str, folder: str, schema: T.StructType | None = None, retrieved_at: dt.datetime | None = None) -> DataFrame:
    """The manifest of a Parquet dataset, reading only files that are new or changed since the last one.

    ``folder`` keeps the digest sums of every file that was read. Sums of the files present now
    add up to the digest of the dataset, which equals that of :func:`dataset_manifest`. A file
    counts as unchanged while its path, size and time of change stay the same.
    """
    kept = f"{folder}/{dataset}_file_sums"
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    stamp = [F.col(f"_metadata.{c}").alias(n) for c, n in (("file_path", "file"), ("file_modification_time", "modified"), ("file_size", "bytes"))]
    present = listed.select("path", *stamp).cache()  # names and sizes; contents are not read
    known, key = written_rows(spark, kept, FILE_SUMS), ["file", "modified", "bytes"]
    changed = [r["path"] for r in present.join(known, key, "left_anti").select("path").collect()]  # the files that are read next
    if changed:
        plain = lambda name: name.split(":", 1)[-1].strip("/")
        reader = spark.read if plain(changed[0]) == plain(path) else spark.read.option("basePath", path)  # for columns in folder names
        rows = (reader.schema(schema) if schema else reader).parquet(*changed)
        rows.groupBy(*stamp).agg(*_digest_sums(rows)).write.mode("append").parquet(kept)
    sums = present.join(written_rows(spark, kept, FILE_SUMS).dropDuplicates(key), key)
    total = sums.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *[F.sum(f"_c{i}").cast("decimal(38,0)").alias(f"_c{i}") for i in range(_CHUNKS)])
    return total.select(
        F.lit(dataset).alias("dataset"), F.lit(path).alias("url"), "rows",
        F.lit(retrieved_at or run_timestamp()).cast("timestamp").alias("retrieved_at"), _digest_of_sums(),
    )


def run_timestamp() -> dt.datetime:
    """Now, in whole seconds; it carries UTC, so it means the same wherever the driver runs."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def dataset_manifest(df: DataFrame, dataset: str, url: str, retrieved_at: dt.datetime | None = None) -> DataFrame:
    """One manifest row: dataset, url, rows, retrieved_at (UTC seconds) and sha256."""
    stamp = retrieved_at or run_timestamp()
    return content_digest(df).select(
        F.lit(dataset).alias("dataset"), F.lit(url).alias("url"), "rows",
        F.lit(stamp).cast("timestamp").alias("retrieved_at"), "sha256",
    )


def manifests(datasets: dict[str, tuple[DataFrame, str]], retrieved_at: dt.datetime | None = None) -> DataFrame:
    """Manifests of several datasets, one row each, all stamped with the same run time."""
    stamp = retrieved_at or run_timestamp()
    out = None
    for name, (df, url) in datasets.items():
        m = dataset_manifest(df, name, url, stamp)
        out = m if out is None else out.unionByName(m)
    return out


def write_manifest_json(manifest: DataFrame, path: str) -> None:
    manifest.coalesce(1).write.mode("overwrite").json(path)


def reconcile(declared: DataFrame, actual: DataFrame) -> DataFrame:
    """Violations between declared manifests and manifests recomputed from the data.

    ``declared`` may lack keys (null url, rows or sha256); ``actual`` has one row
    per dataset that exists. Output: dataset, reason.
    """
    d, a = declared.alias("d"), actual.alias("a")
    joined = d.join(a, F.col("d.dataset") == F.col("a.dataset"), "left")
    missing_key = F.col("d.url").isNull() | F.col("d.rows").isNull() | F.col("d.sha256").isNull()
    reasons = F.array(
        F.when(F.col("a.dataset").isNull(), F.lit("missing dataset")),
        F.when(missing_key, F.lit("missing manifest key")),
        F.when(
            F.col("a.dataset").isNotNull() & F.col("d.rows").isNotNull() & (F.col("d.rows") != F.col("a.rows")),
            F.lit("row count mismatch"),
        ),
        F.when(
            F.col("a.dataset").isNotNull() & F.col("d.sha256").isNotNull() & (F.col("d.sha256") != F.col("a.sha256")),
            F.lit("digest mismatch"),
        ),
    )
    out = joined.select(F.col("d.dataset").alias("dataset"), F.explode(reasons).alias("reason"))
    return out.where(F.col("reason").isNotNull())


def finite_report(df: DataFrame) -> DataFrame:
    """Per floating-point column: rows that are NaN or infinite, and nulls."""
    float_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not float_cols:
        return df.sparkSession.createDataFrame([], "column_name string, non_finite bigint, nulls bigint")
    aggs = []
    for c in float_cols:
        x = F.col(f"`{c}`")
        bad = x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
        aggs += [F.count_if(bad).alias(f"b_{c}"), F.count_if(x.isNull()).alias(f"n_{c}")]
    row = df.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("non_finite"), F.col(f"n_{c}").alias("nulls"))
          for c in float_cols]
    )
    return row.select(F.explode(entries).alias("_e")).select("_e.*")


def _non_finite_places(value: F.Column, kind: T.DataType, path: F.Column) -> F.Column | None:
    """Paths of the NaN and infinite numbers in ``value``, one entry for each; None if its type has no such numbers."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        places = F.when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.array(path))
    elif isinstance(kind, T.StructType):
        parts = [_non_finite_places(value[f.name], f.dataType, F.concat(path, F.lit(f".{f.name}"))) for f in kind]
        parts = [p for p in parts if p is not None]
        places = F.concat(*parts) if parts else None
    elif isinstance(kind, T.ArrayType):
        if _non_finite_places(F.lit(None), kind.elementType, path) is None:
            return None
        places = F.flatten(F.transform(value, lambda x: _non_finite_places(x, kind.elementType, path)))
    elif isinstance(kind, T.MapType):
        if _non_finite_places(F.lit(None), kind.valueType, path) is None:
            return None

        def entry(x: F.Column) -> F.Column:
            return _non_finite_places(x["value"], kind.valueType, F.concat(path, F.lit("."), x["key"].cast("string")))

        places = F.flatten(F.transform(F.map_entries(value), entry))
    else:
        return None
    return None if places is None else F.coalesce(places, F.array().cast("array<string>"))


def non_finite_paths(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Places in structs, lists and map values that hold NaN or infinity: ``keys``, ``path``, ``non_finite``.

    A path joins field names and map keys with dots; the elements of a list share its path. Nulls
    are allowed anywhere. Clean rows give nothing.
    """
    fields = [(f, _non_finite_places(F.col(f"`{f.name}`"), f.dataType, F.lit(f.name))) for f in df.schema if f.name not in keys]
    places = [p for _, p in fields if p is not None]
    found = F.explode(F.concat(*places) if places else F.array().cast("array<string>")).alias("path")
    return df.select(*keys, found).groupBy(*keys, "path").agg(F.count(F.lit(1)).alias("non_finite"))


def publish_records(df: DataFrame, path: str, name: str = "records") -> None:
    """Write ``df`` as JSON lines; write nothing and fail if any number in it is NaN or infinite."""
    assert_publishable(df, name)
    df.write.mode("overwrite").json(path)


def assert_publishable(df: DataFrame, name: str = "table") -> None:
    """Fail when ``df`` is empty or any floating-point value, at any depth, is NaN or infinite."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{name} is empty and cannot be published")
    bad = non_finite_paths(df).orderBy("path").limit(50).collect()
    if bad:
        raise ValueError(f"{name} has non-finite values in: {[r.path for r in bad]}")


def finite_violations(datasets: dict[str, DataFrame]) -> DataFrame:
    """dataset, reason 'non-finite value' for each dataset with a NaN or infinity."""
    spark = next(iter(datasets.values())).sparkSession
    out = spark.createDataFrame([], "dataset string, reason string")
    for name, df in datasets.items():
        bad = finite_report(df).where(F.col("non_finite") > 0).limit(1)
        out = out.unionByName(bad.select(F.lit(name).alias("dataset"), F.lit("non-finite value").alias("reason")))
    return out


def file_digests(spark, path: str) -> DataFrame:
    """SHA-256 and size of every file under ``path``, computed on the executors.

    Reads files whole (``binaryFile``), so it suits files up to about 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        F.col("path"), F.col("length").alias("bytes"), F.sha2(F.col("content"), 256).alias("sha256")
    )


def read_metrics(spark, path: str) -> DataFrame:
    """Read back a metrics folder written by the publishing jobs."""
    return spark.read.json(path)
