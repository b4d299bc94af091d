"""Find credentials in texts with an inverted index of the trigrams that each rule requires.

A rule's pattern is turned into a Boolean query: a text can only match if it
holds all trigrams of one of the rule's clauses.  Postings (trigram, document)
are kept for the trigrams that some rule asks for, and are intersected by
counting; only the texts left over are searched with the pattern.  A rule whose
pattern requires no trigram is searched for in every text.

Everything is built-in Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern that Python and Java read alike.

    A match counts if its ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)

#: Formats that carry their own mark, so that a match is hardly ever chance.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
)

#: Marks a stretch of a match whose characters are not known.
_GAP = "\0"
_MOST_STRINGS = 512


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Clauses of lower-case trigrams; a match holds all trigrams of one clause at least.

    None if some match need not hold any trigram.
    """
    strings = _strings(re._parser.parse(pattern))
    clauses = {frozenset(run[i:i + 3] for run in s.lower().split(_GAP) for i in range(len(run) - 2))
               for s in strings}
    if frozenset() in clauses:
        return None
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def _strings(parsed) -> set[str]:
    """The texts that a parsed pattern matches, with gaps for what can vary."""
    found = {""}
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "SUBPATTERN":
            part = _strings(value[-1])
        elif name == "BRANCH":
            part = set().union(*map(_strings, value[1]))
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            part = {chr(v) for _, v in value}
        elif name == "AT":
            part = {""}
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            once = _strings(inner)
            part = ({""} if least == 0 else once) | ({s + _GAP for s in once} if most > 1 else once)
            part = {_GAP} if least == 0 and most > 1 else part
        else:
            part = {_GAP}
        found = {re.sub(f"{_GAP}+", _GAP, a + b) for a, b in product(found, part)}
        if len(found) > _MOST_STRINGS:
            found = {_GAP}
    return found


def _matches(text: Column, rule: Rule) -> Column:
    """Per match of ``rule``: characters since the match before, its length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
    found = F.transform(F.arrays_zip(between.alias("between"), whole.alias("whole"), judged.alias("judged")),
                        lambda m: F.struct(F.lit(rule.kind).alias("kind"),
                                           F.length(m["between"]).alias("gap"), F.length(m["whole"]).alias("length"),
                                           (F.length(m["judged"]) >= rule.min_length).alias("counts")))
    return F.when(text.rlike(rule.pattern), found)


def _spans(texts: DataFrame, rules: list[Rule], wanted: Column | None = None) -> DataFrame:
    """(id, kind, start, end) of every match in ``texts`` (row, id, text); ends are exclusive."""
    found = [_matches(F.col("text"), r) if wanted is None
             else F.when(F.array_contains(wanted, r.kind), _matches(F.col("text"), r)) for r in rules]
    lists = texts.select("row", "id", F.posexplode(F.array(*found)).alias("rule", "matches"))
    each = lists.select("row", "id", "rule", F.posexplode("matches").alias("nth", "m"))
    so_far = Window.partitionBy("row", "rule").orderBy("nth")
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    return (each.withColumn("end", end).where("m.counts")
            .select("id", "m.kind", (F.col("end") - F.col("m.length")).alias("start"), "end"))


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, id) for every text that holds one of ``trigrams``, in either case."""
    lowered = texts.select("id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "id")


def candidates(texts: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(id, kinds): the rules whose trigram query each text meets; texts that meet none are left out."""
    terms = [F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("clause"), F.lit(len(clause)).alias("needs"),
                      F.lit(t).alias("trigram"))
             for kind, clauses in queries.items() for n, clause in enumerate(clauses) for t in sorted(clause)]
    # One row for each trigram of each rule: as many as the rules have, whatever the corpus.
    asked = texts.sparkSession.range(1).select(F.inline(F.array(*terms)))
    index = postings(texts, sorted({t for clauses in queries.values() for c in clauses for t in c}))
    met = (index.join(F.broadcast(asked), "trigram").groupBy("id", "kind", "clause", "needs").count()
           .where(F.col("count") >= F.col("needs")))
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + MARKED_RULES) -> DataFrame:
    """One row per document with ``spans``: array of (start, nth, kind, end) in code points, in that order.

    Matches of one rule don't overlap and are taken leftmost first; ``nth`` is
    the rule's place in ``rules``.  A null text counts as empty and has no
    spans.  Rows that share an id (or have none) each get the spans of all of
    them.  An empty table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses is not None}
    found = None
    if unindexed := [r for r in rules if r.kind not in indexed]:
        found = _spans(numbered, unindexed)
    if indexed:
        chosen = candidates(texts, indexed).withColumnRenamed("id", "chosen_id")
        left = numbered.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")))
        hits = _spans(left, [r for r in rules if r.kind in indexed], F.col("kinds"))
        found = hits if found is None else found.unionByName(hits)
    places = F.array(*[F.lit(r.kind) for r in rules])
    span = F.struct("start", (F.array_position(places, F.col("kind")) - 1).alias("nth"), "kind", "end")
    by_id = (found.groupBy(F.col("id").alias("found_id"))
             .agg(F.array_sort(F.collect_set(span)).alias("spans")))
    none = F.array().cast(by_id.schema["spans"].dataType)
    return (texts.select("id").join(by_id, F.col("id").eqNullSafe(F.col("found_id")), "left")
            .select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans")))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each basic rule, a digest of them, and all spans as text.

    ``spans`` lists kind:start:end by start, joined by commas; ``base_sha256``
    is the SHA-256 of that list for the basic rules alone.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["nth"] < len(BASE_RULES))
    return find_secrets(docs).select(
        "doc_id", *[count(r.kind) for r in BASE_RULES],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
