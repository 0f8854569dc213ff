"""Secret scanning of every historical text version through an incremental ledger.

Each version of a file is addressed by the digest of its content. The ledger stores, per content and rule version,
what the rule found. A scan looks only at contents that some current rule has not seen, each content once, and
joins the findings back to every path and version that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.spans import match_spans, spans_text
from fraudlens.llm.tables import hex_digest, read_table, stored, whole_text
from fraudlens.session import scratch_path
from fraudlens.sources.store import StoredTable

SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts if its group ``part`` has at least ``least`` characters.

    Raise ``version`` whenever the rule changes: contents scanned under another version are then scanned again.
    """

    kind: str
    pattern: str
    version: int = 1
    part: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def find(self, text: Column) -> Column:
        kept = F.filter(match_spans(text, self.pattern, self.part), lambda m: F.length(m["part"]) >= self.least)
        return F.transform(kept, lambda m: F.struct(m["start"], m["end"]))


#: Kinds in report order: credentials assigned to a name, cloud access keys, long hexadecimal strings, private-key
#: headers, code-hosting tokens, chat tokens and signed web tokens.
RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", part=2, least=8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("host_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def scan_new(versions: DataFrame, ledger: StoredTable, rules: tuple[Rule, ...], text_col: str) -> None:
    """Scan each content that some rule has not seen, for those rules only, and append the findings."""
    contents = versions.select(hex_digest(whole_text(text_col)).alias("blob"), whole_text(text_col).alias("text")) \
        .groupBy("blob").agg(F.first("text").alias("text"))
    if ledger.exists():
        seen = ledger.read().where(F.col("rule").isin([r.key for r in rules])) \
            .groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        contents = contents.join(seen, "blob", "left").where(F.coalesce(F.size("seen"), F.lit(0)) < len(rules))
    else:
        contents = contents.withColumn("seen", F.array().cast("array<string>"))
    unseen = lambda r: ~F.coalesce(F.array_contains("seen", r.key), F.lit(False))
    results = F.array(*(F.when(unseen(r), F.struct(F.lit(r.key).alias("rule"), r.find(F.col("text")).alias("spans")))
                        for r in rules))
    found = contents.select("blob", F.explode(F.filter(results, lambda x: x.isNotNull())).alias("r"))
    ledger.append(found.select("blob", "r.rule", F.col("r.spans").cast(SPANS).alias("spans")),
                  uuid4().hex)


def scan_history(versions: DataFrame, ledger: StoredTable, keys: list[str], rules: tuple[Rule, ...] = RULES,
                 text_col: str = "text") -> DataFrame:
    """Findings of every rule in every row of ``versions`` (``keys`` name the path and version columns).

    NULL texts count as empty. Repeated rows each get the findings. Returns the key columns, ``blob`` and
    ``findings``, an array of (kind, start, end) in code points, ordered by start and then by rule order.
    """
    rows = stored(versions.select(*keys, hex_digest(whole_text(text_col)).alias("blob")), "versions")
    scan_new(versions, ledger, rules, text_col)
    order = reduce(lambda c, x: c.when(F.col("rule") == x[1].key, x[0]), enumerate(rules), F.when(F.lit(False), -1))
    kind = F.split("rule", "@")[0]
    found = ledger.read().where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0)) \
        .select("blob", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), order.alias("rank"), s["end"].alias("end"), kind.alias("kind"))).alias("spans"))
    by_blob = stored(found.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans")),
                     "findings")
    return rows.join(by_blob, "blob", "left").select(*keys, "blob", F.transform(
        F.coalesce("spans", F.array().cast(by_blob.schema["spans"].dataType)),
        lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("findings"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the base kinds, a digest of their spans, and all spans as text."""
    ledger = StoredTable(spark, scratch_path(spark, "secret-ledger"))
    found = scan_history(read_table(spark, data_dir, "documents"), ledger, ["doc_id"])
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), hex_digest(spans_text(base)).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))
