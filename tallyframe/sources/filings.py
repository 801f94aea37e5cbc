"""Company-facts JSON documents flattened to one row per reported fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only the parts of a document that are read: facts.us-gaap.<tag>.units.<unit>[].
_FACT = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("accn", T.StringType()),
        T.StructField("fy", T.LongType()),
        T.StructField("fp", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("filed", T.StringType()),
    ]
)
_TAG = T.StructType([T.StructField("units", T.MapType(T.StringType(), T.ArrayType(_FACT)))])
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "facts",
            T.StructType([T.StructField("us-gaap", T.MapType(T.StringType(), _TAG))]),
        )
    ]
)


def _iso_date(c: F.Column) -> F.Column:
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def filing_facts(documents: DataFrame) -> DataFrame:
    """One row per element of ``facts['us-gaap'][tag].units[unit]`` of every document.

    A document without a us-gaap branch, or a tag without units, gives no rows;
    ``pos`` is the element's zero-based place in its list.
    """
    parsed = documents.select(
        "doc_id", "cik", F.from_json("payload", PAYLOAD_SCHEMA).alias("_p")
    )
    tags = parsed.select(
        "doc_id", "cik", F.explode(F.col("_p.facts").getField("us-gaap")).alias("tag", "_t")
    )
    units = tags.select("doc_id", "cik", "tag", F.explode("_t.units").alias("unit", "_facts"))
    facts = units.select(
        "doc_id", "cik", "tag", "unit", F.posexplode("_facts").alias("pos", "_f")
    )
    return facts.select(
        "doc_id", "cik", "tag", "unit", F.col("pos").cast("int").alias("pos"),
        _iso_date(F.col("_f.start")).alias("start"),
        _iso_date(F.col("_f.end")).alias("end"),
        F.col("_f.val").alias("val"),
        F.col("_f.accn").alias("accn"),
        F.col("_f.fy").cast("int").alias("fy"),
        F.col("_f.fp").alias("fp"),
        F.col("_f.form").alias("form"),
        _iso_date(F.col("_f.filed")).alias("filed"),
    )
