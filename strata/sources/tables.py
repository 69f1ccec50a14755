"""Named Parquet tables with fixed schemas.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Reading with a declared schema keeps jobs independent of schema inference
and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "logons": _schema(
        ("event_time", L), ("event_id", L), ("log_host", S), ("user_name", S),
        ("domain_name", S), ("logon_id", S), ("subject_logon_id", S), ("status", S),
        ("source", S), ("destination", S), ("service_name", S), ("process_id", S),
        ("parent_process_id", S), ("process_name", S), ("logon_type", D)),
    "social_edges": _schema(("src", L), ("dst", L)),
    "shipments": _schema(
        ("buyer_dea_no", S), ("buyer_state", S), ("buyer_county", S),
        ("buyer_bus_act", S), ("drug_name", S), ("month_date", S), ("dos_str", S),
        ("pills_per_month", D), ("calc_weight_per_month_grams", D), ("ds", S)),
    "flows": _schema(
        ("start_time", T.TimestampNTZType()), ("dur", D), ("proto", S), ("src_addr", S),
        ("sport", S), ("dir", S), ("dst_addr", S), ("dport", S), ("state", S),
        ("tot_pkts", L), ("tot_bytes", L), ("src_bytes", L), ("label", S)),
    "grn_edges": _schema(
        ("source_file", S), ("tf", S), ("gene", S), ("importance", D), ("rho", D),
        ("triplet_rank", L)),
    "subjects": _schema(
        ("subject", S), ("sex", S), ("age", I), ("bmi", D), ("fev1", D),
        ("pack_years", D), ("status", S)),
    "samples": _schema(
        ("sample", S), ("study", S), ("alias", S), ("center", S), ("read_count", L)),
    "clade_abundance": _schema(("sample", S), ("clade_name", S), ("abundance", D)),
    "expression": _schema(
        ("probe", S), ("chrom", S), ("symbol", S), ("subject", S), ("value", D)),
    "regulatory_links": _schema(
        ("kind", S), ("source", S), ("target", S), ("weight", D)),
    "cohort_motifs": _schema(("cohort", S), ("tf", S), ("gene", S), ("score", D)),
    "compounds": _schema(("num", L), ("name", S), ("smiles", S), ("p_np", I)),
    "bench_timings": _schema(
        ("dataset", S), ("variant", S), ("stage", S), ("rep", I), ("n_rows", L),
        ("n_cols", L), ("seconds", D)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "benchmark": _schema(("item_id", L), ("text", S)),
    "labels": _schema(("doc_id", L), ("quality", I), ("toxic", I)),
    "conversations": _schema(
        ("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}

SCHEMAS["office_flows"] = SCHEMAS["flows"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
