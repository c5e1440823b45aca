"""Find credentials in texts with an incremental ledger of scanned contents.

A text is addressed by the SHA-256 of its content. Each content is scanned once per
version of each rule, whatever number of paths or versions hold it, and the findings
are joined back to every path. A ledger kept from earlier runs spares the next run
all contents it has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import stored, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    ``hint`` is an expression of the text that is true wherever a match can be.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
        r"text rlike '(?i)(passw|secret|token|api_?key)'",
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16, "contains(text, 'AKIA')"),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32, "text rlike '[0-9a-f]{32}'"),
)


def _spans(rule: Rule) -> Column:
    """Spans of one rule's matches in ``text``: code points, end exclusive.

    The pieces between the matches give the places: a match starts after all pieces
    up to it and all matches before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    values = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    pieces = F.split("text", rule.pattern, -1)
    parts = F.transform(
        F.arrays_zip(matches.alias("m"), values.alias("v"), F.slice(pieces, 1, F.size(matches)).alias("p")),
        lambda x: F.struct(
            F.length(x["p"]).cast("long").alias("gap"),
            F.length(x["m"]).cast("long").alias("size"),
            F.length(x["v"]).alias("value"),
        ),
    )
    placed = F.aggregate(
        parts,
        F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<start:long,end:long>>").alias("spans")),
        lambda state, x: F.struct(
            (state["end"] + x["gap"] + x["size"]).alias("end"),
            F.when(
                x["value"] >= rule.least,
                F.concat(
                    state["spans"],
                    F.array(
                        F.struct(
                            (state["end"] + x["gap"]).alias("start"),
                            (state["end"] + x["gap"] + x["size"]).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
        lambda state: state["spans"],
    )
    none = F.array().cast("array<struct<start:long,end:long>>")
    return F.when(F.expr(rule.hint), placed).otherwise(none)


def address(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the content address ``blob`` of each row; null text is empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")
    )


def scan_new_contents(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for contents of ``docs`` that ``ledger`` lacks under a rule's version.

    A ledger row holds ``blob``, ``kind``, ``version`` and ``spans``; a content without
    findings has a row too, so that it isn't scanned again.
    """
    # One row of each content is scanned: the one with the smallest doc_id.
    wanted = address(docs).groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    versions = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("known"))
        wanted = wanted.join(known, "blob", "left").select(
            "blob", "doc_id", F.array_except(versions, F.coalesce("known", F.array().cast(_VERSIONS))).alias("due")
        )
        wanted = wanted.where(F.size("due") > 0)
    else:
        wanted = wanted.withColumn("due", versions)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    scanned = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"])).where(
        F.unhex(F.sha2("text", 256)) == F.col("blob")
    )
    entries = [
        F.when(
            F.array_contains("due", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))),
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(r).alias("spans")),
        )
        for r in rules
    ]
    found = scanned.select("blob", F.array_compact(F.array(*entries)).alias("entries"))
    # Repeated rows of the chosen document give the same entries again.
    return found.dropDuplicates(["blob"]).select("blob", F.inline("entries"))


_VERSIONS = "array<struct<kind:string,version:int>>"


def spans_by_content(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``spans`` (start, rank, end, kind) of each content with findings.

    Findings of older rule versions don't count. Spans are ordered by start, then by
    the order of ``rules``.
    """
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    current = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.version))])
    return (
        ledger.where(F.size("spans") > 0)
        .where(current[F.col("kind")] == F.col("version"))
        .select("blob", "kind", order[F.col("kind")].alias("rank"), F.inline("spans"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "end", "kind"))).alias("spans"))
    )


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All spans of each row of ``docs``: ``doc_id`` and ``spans``.

    One row comes out per row, repeated rows and null ``doc_id`` included.
    """
    found = address(docs).join(spans_by_content(ledger, rules), "blob", "left")
    return found.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def updated_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, path: str | None = None) -> DataFrame:
    """A ledger that covers all contents of ``docs``.

    What the ledger stored at ``path`` lacks is scanned and appended to it; it is made
    if missing. Without a path, everything is scanned into a new one.
    """
    if path is None:
        return stored(scan_new_contents(docs, None, rules), "secret-ledger")
    spark, schema = docs.sparkSession, scan_new_contents(docs, None, rules).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    scan_new_contents(docs, spark.read.schema(schema).parquet(path), rules).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def scan_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: str | None = None) -> DataFrame:
    """Scan ``docs`` with the ledger stored at ``ledger``, or an empty one; see ``findings_by_document``."""
    return findings_by_document(docs, updated_ledger(docs, rules, ledger), rules)


def redact_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    Overlapping secrets become one. Other rows and columns stay as they are, null
    texts included. ``ledger`` is as for ``scan_documents``.
    """
    found = spans_by_content(updated_ledger(docs, rules, ledger), rules).toDF("found_blob", "found_spans")
    text = docs["text"]
    clean = F.when(found["found_spans"].isNotNull(), _redacted(text, found["found_spans"])).otherwise(text)
    joined = docs.join(found, F.unhex(F.sha2(text, 256)) == found["found_blob"], "left")
    return joined.select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])


def _redacted(text: Column, spans: Column) -> Column:
    rest = lambda start, size: F.substring(text, (start + 1).cast("int"), size.cast("int"))
    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["end"], F.concat(s["kept"], rest(s["end"], x["start"] - s["end"]), F.lit("[secret]")))
            .otherwise(s["kept"])
            .alias("kept"),
            F.greatest(s["end"], x["end"]).alias("end"),
        ),
        lambda s: F.concat(s["kept"], rest(s["end"], F.length(text))),
    )
