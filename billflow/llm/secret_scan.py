"""Secrets in texts, found with regular expressions behind a trigram index.

Each rule's expression yields a Boolean query: strings of which a match must
hold one, each of them as the trigrams that it consists of. An inverted index
lists the documents of every trigram that some query names. Intersecting these
lists gives a rule's candidates, and only they are searched with its
expression. Rules without mandatory trigrams search every document. All of it
is DataFrame operations; positions come from the lengths of matches and gaps.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
_FEW = 64  # strings that a part of an expression may stand for before it counts as unknown


def _strings(parsed) -> list[list[str] | None]:
    """What a parsed expression consists of: lists of strings, of which each match holds one, or None for anything."""
    out: list[list[str] | None] = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            out.append([chr(value).lower()])
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            out.append([chr(v).lower() for _, v in value])
        elif name == "SUBPATTERN":
            out += _strings(value[-1])
        elif name == "BRANCH":
            ways = [_joined(_strings(way)) for way in value[1]]
            out.append([s for way in ways for s in way[0]] if all(len(w) == 1 and w[0] for w in ways) else None)
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            own = _joined(_strings(value[2]))
            out.append(["", *own[0]] if len(own) == 1 and own[0] else None)
        elif name == "MAX_REPEAT" and value[0] > 0:
            out += [*_strings(value[2]), None]
        else:
            out.append(None)
    return out


def _joined(found: list[list[str] | None]) -> list[list[str] | None]:
    """Neighbouring lists of strings as lists of their combinations."""
    out: list[list[str] | None] = []
    for own in found:
        if own and out and out[-1] and len(out[-1]) * len(own) <= _FEW:
            out[-1] = [a + b for a, b in product(out[-1], own)]
        else:
            out.append(own)
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Groups of trigram sets: a match holds, for each group, all trigrams of one of its sets.

    Trigrams are in lower case. The list is empty if no trigram is mandatory.
    """
    groups = [g for g in _joined(_strings(re._parser.parse(pattern))) if g and min(map(len, g)) >= 3]
    sets = [{frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in group} for group in groups]
    return [sorted((s for s in group if not any(other < s for other in group)), key=sorted) for group in sets]


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, kinds): the rules with mandatory trigrams that each document may match."""
    wanted = [(rule.kind, g, s, t) for rule in rules for g, group in enumerate(trigram_query(rule.pattern))
              for s, trigrams in enumerate(group) for t in sorted(trigrams)]
    trigrams = F.array(*[F.lit(t) for t in sorted({t for *_, t in wanted})])
    postings = (texts.select("id", F.lower("text").alias("text"))
                .select("id", F.explode(F.filter(trigrams, lambda t: F.contains("text", t))).alias("trigram")))
    queries = texts.sparkSession.createDataFrame(wanted, "kind string, part int, string int, trigram string")
    sizes = queries.groupBy("kind", "part", "string").agg(F.count("*").alias("needed"))
    parts = queries.groupBy("kind").agg(F.count_distinct("part").alias("parts"))
    by_string = (postings.join(F.broadcast(queries), "trigram").groupBy("id", "kind", "part", "string")
                 .agg(F.count_distinct("trigram").alias("n")).join(F.broadcast(sizes), ["kind", "part", "string"])
                 .where(F.col("n") == F.col("needed")))
    return (by_string.groupBy("id", "kind").agg(F.count_distinct("part").alias("n"))
            .join(F.broadcast(parts), "kind").where(F.col("n") == F.col("parts"))
            .groupBy("id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule in a text: start, order of the rule, end and kind."""
    pattern = F.lit(rule.pattern)
    lengths = F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), F.length),
        F.arrays_zip(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("whole"),
                     F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part")),
        lambda gap, match: F.struct(gap.alias("gap"), match["whole"].alias("whole"), match["part"].alias("part")))
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")

    def add(held: Column, m: Column) -> Column:
        start = held["at"] + m["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), (start + m["whole"]).alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct((start + F.coalesce(m["whole"], F.lit(0))).alias("at"),
                        F.when(m["part"] >= rule.least, F.array_append(held["spans"], span))
                        .otherwise(held["spans"]).alias("spans"))

    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda held: held["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def _searched(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The rows of ``texts`` (id, text and others) with the ``spans`` of their secrets."""
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = texts.withColumn("kinds", F.array().cast("array<string>"))
    if indexed:
        candidates = _candidates(texts, indexed).withColumnRenamed("id", "candidate")
        found = texts.join(candidates, F.col("id").eqNullSafe(F.col("candidate")), "left")
    text = F.col("text")
    spans = [_spans(text, rule, k) if rule not in indexed else
             F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, k)) for k, rule in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    return found.select(*texts.columns, F.sort_array(F.concat(*[F.coalesce(s, none) for s in spans])).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, spans array<struct<start, rule, end, kind>>) of every row.

    Starts and ends count code points from 0, ends are exclusive; spans are
    sorted by start, then by the order of ``rules``. Matches of one rule do
    not overlap. Null texts count as empty. Rows that repeat an id are searched
    one by one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _searched(texts, rules).select(F.col("id").alias("doc_id"), "spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch of overlapping or touching spans replaced by ``mask``."""

    def add(held: Column, span: Column) -> Column:
        more = F.substring(text, held["at"] + 1, span["start"] - held["at"])
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"),
                        F.when((span["start"] > held["at"]) | (held["at"] == 0), F.concat(held["text"], more, F.lit(mask)))
                        .otherwise(held["text"]).alias("text"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                       lambda held: F.concat(held["text"], F.substring(text, held["at"] + 1, F.lit(2**31 - 1))))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Every row with the secrets in its text masked, and their number as ``n_secrets``.

    A text is masked in the row in which it was searched, so rows need no id.
    """
    others = F.struct(*[c for c in docs.columns if c != text_col])
    texts = docs.select(F.xxhash64(text_col).alias("id"), F.col(text_col).alias("text"), others.alias("others"))
    text = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return _searched(texts, rules).select(
        *[text.alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns],
        F.size("spans").alias("n_secrets"))
