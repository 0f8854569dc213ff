"""Personal data found by weak supervision: labelers vote, EM weighs them, a classifier decides.

Patterns propose candidate spans. For each candidate, a pattern labeler, a gazetteer labeler and a context labeler
vote on whether it is personal data. Without any hand-labelled span, expectation-maximisation estimates how
reliable each labeler is and how likely each candidate is real; a logistic span classifier is then fitted to those
likelihoods and judges every candidate. Spans that satisfy the strict pattern of their kind are always reported.

Candidates take few distinct combinations of votes and shape, so both models are fitted on a table of combination
counts whose size is bounded by :data:`COMBINATIONS` whatever the corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.spans import digits, match_spans, passes_luhn, spans_text
from fraudlens.llm.tables import hex_digest, read_table, stored, whole_text

LABELERS = ("pattern", "gazetteer", "context")
SHAPES = ("grouped", "long", "inside_word")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where to look, when a match is strictly valid, and what speaks for it."""

    name: str
    pattern: str
    strict: object
    known: str
    cues: str


def _address_parts(value: Column) -> Column:
    small = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255)
    return F.forall(F.split(value, "\\."), small)


def _digit_count(low: int, high: int):
    return lambda value: F.length(digits(value)).between(low, high)


#: A match may start where the last one ended or where its run of characters starts, so a long run is read once.
#: Order of kinds: email addresses, IPv4 addresses, payment cards, international phone numbers, then candidates
#: without a strict form: spelled-out email addresses and other digit groups (local phone or account numbers).
#: ``known`` lists well-known mail hosts, private address ranges, card issuer prefixes and calling codes.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), r"\.(com|org|net|edu|gov|io|de|fr|es|uk)$", "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _address_parts,
         r"^(10|127|172|192|169)\.", "ip|address|host|server|login|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+",
         lambda v: F.length(digits(v)).between(13, 19) & passes_luhn(digits(v)),
         "^[3-6]", "card|visa|pay|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15),
         r"^\+(1|33|34|44|49)[^0-9]", "phone|tel|call|fax|mobile|anruf|appel"),
    Kind("written_email", r"(?:\G|(?<![A-Za-z0-9._-]))[A-Za-z0-9._-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++)++",
         lambda v: F.lit(False), "(com|org|net|edu|de|fr|es|uk)$", "mail|contact|write|kontakt|correo|courriel"),
    Kind("number", r"(?:\G|(?<![0-9+]))\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
         lambda v: F.lit(False), r"^\(?0|555", "phone|tel|call|fax|mobile|ssn|account|konto|compte|cuenta"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
COMBINATIONS = len(KINDS) * 2 ** (len(LABELERS) + len(SHAPES))
CANDIDATES = "array<struct<kind:int,start:int,end:int,strict:boolean,votes:int>>"


def candidates(text: Column) -> Column:
    """Every candidate span of a text, with its votes and shape packed into one number."""
    def of(rank: int, kind: Kind) -> Column:
        def judge(m: Column) -> Column:
            strict, value, before = kind.strict(m["value"]), m["value"], F.lower(m["before"])
            bits = (strict, value.rlike(kind.known), before.rlike(kind.cues),
                    value.rlike("[\\x20()-]"), F.length(value) > 16, before.rlike("[a-z0-9]$"))
            votes = reduce(lambda a, b: a + b, (F.when(b, 1 << i).otherwise(0) for i, b in enumerate(bits)))
            return F.struct(F.lit(rank).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                            strict.alias("strict"), votes.alias("votes"))
        return F.transform(match_spans(text, kind.pattern), judge)
    return F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS))).cast(CANDIDATES)


def _bits(votes: int) -> list[int]:
    return [votes >> i & 1 for i in range(len(LABELERS) + len(SHAPES))]


def estimate_reliabilities(counts: dict[tuple[int, int], int], rounds: int = 50) -> tuple[dict, list[tuple[float, float]]]:
    """EM over vote combinations: P(real) of each, and each labeler's vote rate on real and on false candidates."""
    rates = [(0.8, 0.2)] * len(LABELERS)
    prior, real = {k: 0.5 for k, _ in counts}, {}
    for _ in range(rounds):
        for kind, votes in counts:
            odds = math.log(prior[kind] / (1 - prior[kind]))
            for vote, (yes, no) in zip(_bits(votes), rates):
                odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            real[kind, votes] = 1 / (1 + math.exp(-odds))
        total = sum(counts.values())
        mass = sum(n * real[c] for c, n in counts.items())
        rates = []
        for i in range(len(LABELERS)):
            on_real = sum(n * real[c] for c, n in counts.items() if _bits(c[1])[i])
            on_false = sum(n * (1 - real[c]) for c, n in counts.items() if _bits(c[1])[i])
            yes, no = (on_real + 1) / (mass + 2), (on_false + 1) / (total - mass + 2)
            rates.append((max(yes, no), min(yes, no)))  # a vote never speaks against a candidate
        for kind in prior:
            own = [(n, real[c]) for c, n in counts.items() if c[0] == kind]
            prior[kind] = (1 + sum(n * p for n, p in own)) / (2 + sum(n for n, _ in own))
    return real, rates


def fit_span_classifier(counts: dict[tuple[int, int], int], real: dict, steps: int = 300) -> dict[tuple[int, int], float]:
    """Logistic regression on kind, votes and shape against EM's likelihoods; the score of each combination."""
    rows = [(k, v, [float(k == i) for i in range(len(KINDS))] + [float(b) for b in _bits(v)], n)
            for (k, v), n in counts.items()]
    width, total = len(KINDS) + len(LABELERS) + len(SHAPES), sum(counts.values()) or 1
    weights = [0.0] * width
    score = lambda x: 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x))))
    for _ in range(steps):
        slope = [1e-4 * w for w in weights]
        for k, v, x, n in rows:
            miss = (score(x) - real[k, v]) * n / total
            slope = [s + miss * f for s, f in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return {(k, v): score(x) for k, v, x, _ in rows}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Personal-data spans of every row: ``doc_id`` and ``findings``, an array of (kind, start, end, score).

    Spans are in code points, ordered by kind and start. NULL texts count as empty and have no spans; repeated rows
    each get theirs; an empty table gives an empty result. Candidates that fail their strict pattern are reported
    when the classifier gives them at least ``least``; card, address and phone candidates that fail it never are.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), candidates(whole_text(text_col)).alias("found")),
                  "personal-data")
    combos = rows.select(F.explode("found").alias("c")).groupBy("c.kind", "c.votes").count().collect()
    counts = {(r["kind"], r["votes"]): r["count"] for r in combos}
    real, _ = estimate_reliabilities(counts)
    scores = fit_span_classifier(counts, real)
    table = F.create_map(*(F.lit(x) for (k, v), p in scores.items() for x in (k * 64 + v, float(p)))) \
        if scores else F.create_map(F.lit(-1), F.lit(0.0))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    loose = [i for i, k in enumerate(KINDS) if k.name not in BASE_KINDS]
    score = lambda c: F.element_at(table, c["kind"] * 64 + c["votes"])
    keep = F.filter("found", lambda c: c["strict"] | (c["kind"].isin(loose) & (score(c) >= least)))
    return rows.select("doc_id", F.transform(keep, lambda c: F.struct(
        F.element_at(names, c["kind"] + 1).alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
        score(c).alias("score"))).alias("findings"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), hex_digest(spans_text(base)).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))
